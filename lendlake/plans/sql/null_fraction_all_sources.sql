-- Missing values of every column of every typed source.
WITH r AS (
  SELECT 'application_train' AS table_name, c.column_name, n.n_rows,
         (SELECT count(*) FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM application_train)
                                UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) v
          WHERE v.column_name = c.column_name
            AND (v.value IS NULL OR (c.data_type = 'DOUBLE' AND v.value IN ('nan', '-nan')))) AS n_missing
  FROM information_schema.columns c, (SELECT count(*) AS n_rows FROM application_train) n
  WHERE c.table_name = 'application_train'
  UNION ALL
  SELECT 'application_test' AS table_name, c.column_name, n.n_rows,
         (SELECT count(*) FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM application_test)
                                UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) v
          WHERE v.column_name = c.column_name
            AND (v.value IS NULL OR (c.data_type = 'DOUBLE' AND v.value IN ('nan', '-nan')))) AS n_missing
  FROM information_schema.columns c, (SELECT count(*) AS n_rows FROM application_test) n
  WHERE c.table_name = 'application_test'
  UNION ALL
  SELECT 'bureau' AS table_name, c.column_name, n.n_rows,
         (SELECT count(*) FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau)
                                UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) v
          WHERE v.column_name = c.column_name
            AND (v.value IS NULL OR (c.data_type = 'DOUBLE' AND v.value IN ('nan', '-nan')))) AS n_missing
  FROM information_schema.columns c, (SELECT count(*) AS n_rows FROM bureau) n
  WHERE c.table_name = 'bureau'
  UNION ALL
  SELECT 'bureau_balance' AS table_name, c.column_name, n.n_rows,
         (SELECT count(*) FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau_balance)
                                UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) v
          WHERE v.column_name = c.column_name
            AND (v.value IS NULL OR (c.data_type = 'DOUBLE' AND v.value IN ('nan', '-nan')))) AS n_missing
  FROM information_schema.columns c, (SELECT count(*) AS n_rows FROM bureau_balance) n
  WHERE c.table_name = 'bureau_balance'
  UNION ALL
  SELECT 'previous_application' AS table_name, c.column_name, n.n_rows,
         (SELECT count(*) FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM previous_application)
                                UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) v
          WHERE v.column_name = c.column_name
            AND (v.value IS NULL OR (c.data_type = 'DOUBLE' AND v.value IN ('nan', '-nan')))) AS n_missing
  FROM information_schema.columns c, (SELECT count(*) AS n_rows FROM previous_application) n
  WHERE c.table_name = 'previous_application'
  UNION ALL
  SELECT 'pos_cash_balance' AS table_name, c.column_name, n.n_rows,
         (SELECT count(*) FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM pos_cash_balance)
                                UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) v
          WHERE v.column_name = c.column_name
            AND (v.value IS NULL OR (c.data_type = 'DOUBLE' AND v.value IN ('nan', '-nan')))) AS n_missing
  FROM information_schema.columns c, (SELECT count(*) AS n_rows FROM pos_cash_balance) n
  WHERE c.table_name = 'pos_cash_balance'
  UNION ALL
  SELECT 'installments_payments' AS table_name, c.column_name, n.n_rows,
         (SELECT count(*) FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM installments_payments)
                                UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) v
          WHERE v.column_name = c.column_name
            AND (v.value IS NULL OR (c.data_type = 'DOUBLE' AND v.value IN ('nan', '-nan')))) AS n_missing
  FROM information_schema.columns c, (SELECT count(*) AS n_rows FROM installments_payments) n
  WHERE c.table_name = 'installments_payments'
  UNION ALL
  SELECT 'credit_card_balance' AS table_name, c.column_name, n.n_rows,
         (SELECT count(*) FROM (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM credit_card_balance)
                                UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) v
          WHERE v.column_name = c.column_name
            AND (v.value IS NULL OR (c.data_type = 'DOUBLE' AND v.value IN ('nan', '-nan')))) AS n_missing
  FROM information_schema.columns c, (SELECT count(*) AS n_rows FROM credit_card_balance) n
  WHERE c.table_name = 'credit_card_balance')
SELECT table_name, column_name, n_rows::BIGINT AS n_rows, n_missing::BIGINT AS n_missing,
       CASE WHEN n_rows > 0 THEN n_missing / n_rows END AS null_fraction
FROM r
