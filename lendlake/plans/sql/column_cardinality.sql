-- Distinct non-missing values per column; numbers compare by value.
WITH cols AS (SELECT column_name, data_type, ordinal_position FROM information_schema.columns
              WHERE table_name = 'application_train'),
vals AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM application_train)
         UNPIVOT (value FOR column_name IN (COLUMNS(*)))),
keys AS (
  SELECT v.column_name,
         CASE WHEN c.data_type = 'VARCHAR' THEN v.value
              WHEN v.value IN ('nan', '-nan') THEN NULL
              ELSE (CASE WHEN TRY_CAST(v.value AS DOUBLE) = 0 THEN 0.0 ELSE TRY_CAST(v.value AS DOUBLE) END)::VARCHAR
         END AS k
  FROM vals v JOIN cols c USING (column_name)),
d AS (SELECT column_name, count(DISTINCT k) AS n FROM keys GROUP BY column_name)
SELECT c.ordinal_position::INTEGER AS ordinal, c.column_name, coalesce(d.n, 0)::BIGINT AS n_distinct
FROM cols c LEFT JOIN d USING (column_name)
