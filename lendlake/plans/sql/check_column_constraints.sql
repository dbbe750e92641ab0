-- Values the typed staging table would reject, per column and rule.
WITH cols AS (SELECT column_name, data_type, ordinal_position FROM information_schema.columns
         WHERE table_name = 'application_train'),
vals AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM application_train)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
rules AS (
  SELECT 'sk_id_curr' AS column_name, 'not_null' AS rule
  UNION ALL SELECT 'target', 'not_null'
  UNION ALL SELECT 'target', 'range'
  UNION ALL SELECT column_name, 'range' FROM cols WHERE data_type = 'DOUBLE'
  UNION ALL SELECT column_name, 'max_length' FROM cols WHERE data_type = 'VARCHAR')
SELECT r.column_name, r.rule, count(*) FILTER (WHERE CASE r.rule
         WHEN 'not_null' THEN v.value IS NULL
         WHEN 'max_length' THEN length(v.value) > 100 AND length(rtrim(v.value)) > 100
         ELSE v.value IS NOT NULL AND v.value NOT IN ('nan', '-nan') AND CASE WHEN r.column_name = 'target'
                THEN TRY_CAST(v.value AS DOUBLE) NOT BETWEEN -32768 AND 32767
                ELSE abs(round(TRY_CAST(v.value AS DOUBLE), 3)) >= 1e11 END
       END)::BIGINT AS n_violations
FROM rules r JOIN vals v ON v.column_name = r.column_name
GROUP BY r.column_name, r.rule
