-- Exact copies and repeated first-column keys per source table.
WITH r AS (
  SELECT 'application_train' AS table_name, (SELECT count(*) FROM application_train) AS n_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM application_train)) AS n_distinct_rows,
         (SELECT count(DISTINCT sk_id_curr) FROM application_train) AS n_keys,
         (SELECT count(*) FROM (SELECT sk_id_curr FROM (SELECT DISTINCT * FROM application_train) WHERE sk_id_curr IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS n_keys_repeated
  UNION ALL SELECT 'application_test', (SELECT count(*) FROM application_test),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM application_test)),
         (SELECT count(DISTINCT sk_id_curr) FROM application_test),
         (SELECT count(*) FROM (SELECT sk_id_curr FROM (SELECT DISTINCT * FROM application_test) WHERE sk_id_curr IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'bureau', (SELECT count(*) FROM bureau),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau)),
         (SELECT count(DISTINCT sk_id_curr) FROM bureau),
         (SELECT count(*) FROM (SELECT sk_id_curr FROM (SELECT DISTINCT * FROM bureau) WHERE sk_id_curr IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'bureau_balance', (SELECT count(*) FROM bureau_balance),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance)),
         (SELECT count(DISTINCT sk_id_bureau) FROM bureau_balance),
         (SELECT count(*) FROM (SELECT sk_id_bureau FROM (SELECT DISTINCT * FROM bureau_balance) WHERE sk_id_bureau IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'previous_application', (SELECT count(*) FROM previous_application),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application)),
         (SELECT count(DISTINCT sk_id_prev) FROM previous_application),
         (SELECT count(*) FROM (SELECT sk_id_prev FROM (SELECT DISTINCT * FROM previous_application) WHERE sk_id_prev IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'pos_cash_balance', (SELECT count(*) FROM pos_cash_balance),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash_balance)),
         (SELECT count(DISTINCT sk_id_prev) FROM pos_cash_balance),
         (SELECT count(*) FROM (SELECT sk_id_prev FROM (SELECT DISTINCT * FROM pos_cash_balance) WHERE sk_id_prev IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'installments_payments', (SELECT count(*) FROM installments_payments),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM installments_payments)),
         (SELECT count(DISTINCT sk_id_prev) FROM installments_payments),
         (SELECT count(*) FROM (SELECT sk_id_prev FROM (SELECT DISTINCT * FROM installments_payments) WHERE sk_id_prev IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'credit_card_balance', (SELECT count(*) FROM credit_card_balance),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_card_balance)),
         (SELECT count(DISTINCT sk_id_prev) FROM credit_card_balance),
         (SELECT count(*) FROM (SELECT sk_id_prev FROM (SELECT DISTINCT * FROM credit_card_balance) WHERE sk_id_prev IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'intake_lines', (SELECT count(*) FROM intake_lines),
         (SELECT count(*) FROM (SELECT DISTINCT file_name, line FROM intake_lines)),
         (SELECT count(DISTINCT file_name) FROM intake_lines),
         (SELECT count(*) FROM (SELECT file_name FROM (SELECT DISTINCT file_name, line FROM intake_lines) WHERE file_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1)))
SELECT table_name, n_rows::BIGINT AS n_rows, n_distinct_rows::BIGINT AS n_distinct_rows,
       (n_rows - n_distinct_rows)::BIGINT AS n_copies, n_keys::BIGINT AS n_keys,
       n_keys_repeated::BIGINT AS n_keys_repeated
FROM r
