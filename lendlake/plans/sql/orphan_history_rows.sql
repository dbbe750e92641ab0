-- History rows whose parent applicant, credit or loan is missing, per link.
WITH apps AS (SELECT sk_id_curr AS k FROM application_train UNION SELECT sk_id_curr FROM application_test),
credits AS (SELECT DISTINCT sk_id_bureau AS k FROM bureau),
loans AS (SELECT DISTINCT sk_id_prev AS k, sk_id_curr AS o FROM previous_application),
links AS (
  SELECT 'bureau.sk_id_curr' AS link, sk_id_curr AS k, NULL::BIGINT AS o, sk_id_curr IN (SELECT k FROM apps) AS matched, TRUE AS same_owner FROM bureau
  UNION ALL SELECT 'previous_application.sk_id_curr', sk_id_curr, NULL, sk_id_curr IN (SELECT k FROM apps), TRUE FROM previous_application
  UNION ALL SELECT 'bureau_balance.sk_id_bureau', sk_id_bureau, NULL, sk_id_bureau IN (SELECT k FROM credits), TRUE FROM bureau_balance
  UNION ALL SELECT 'pos_cash_balance.sk_id_prev', p.sk_id_prev, p.sk_id_curr, p.sk_id_prev IN (SELECT k FROM loans),
    EXISTS (SELECT 1 FROM loans l WHERE l.k = p.sk_id_prev AND l.o = p.sk_id_curr) FROM pos_cash_balance p
  UNION ALL SELECT 'installments_payments.sk_id_prev', p.sk_id_prev, p.sk_id_curr, p.sk_id_prev IN (SELECT k FROM loans),
    EXISTS (SELECT 1 FROM loans l WHERE l.k = p.sk_id_prev AND l.o = p.sk_id_curr) FROM installments_payments p
  UNION ALL SELECT 'credit_card_balance.sk_id_prev', p.sk_id_prev, p.sk_id_curr, p.sk_id_prev IN (SELECT k FROM loans),
    EXISTS (SELECT 1 FROM loans l WHERE l.k = p.sk_id_prev AND l.o = p.sk_id_curr) FROM credit_card_balance p)
SELECT link, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE k IS NULL OR NOT coalesce(matched, FALSE))::BIGINT AS n_orphan_rows,
       count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND NOT coalesce(matched, FALSE))::BIGINT AS n_orphan_keys,
       count(*) FILTER (WHERE coalesce(matched, FALSE) AND o IS NOT NULL AND NOT same_owner)::BIGINT AS n_mismatched_owner
FROM links GROUP BY link
