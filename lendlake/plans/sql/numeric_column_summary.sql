-- Count, mean, sample std, min and max of each numeric column over non-missing values.
WITH cols AS (SELECT column_name, data_type, ordinal_position FROM information_schema.columns
         WHERE table_name = 'application_train'),
vals AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM application_train)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
x AS (SELECT v.column_name, CASE WHEN NOT (v.value IS NULL OR (c.data_type = 'DOUBLE' AND v.value IN ('nan', '-nan'))) THEN TRY_CAST(v.value AS DOUBLE) END AS x
      FROM vals v JOIN cols c USING (column_name) WHERE c.data_type IN ('BIGINT', 'DOUBLE'))
SELECT column_name, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max
FROM x GROUP BY column_name
