-- Distribution of the per-column missing fractions.
WITH cols AS (SELECT column_name, data_type, ordinal_position FROM information_schema.columns
         WHERE table_name = 'application_train'),
vals AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM application_train)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
m AS (SELECT v.column_name, count(*) FILTER (WHERE (v.value IS NULL OR (c.data_type = 'DOUBLE' AND v.value IN ('nan', '-nan')))) AS n_missing
      FROM vals v JOIN cols c USING (column_name) GROUP BY v.column_name),
n AS (SELECT count(*) AS n_rows FROM application_train),
fractions AS (
  SELECT c.column_name,
         CASE WHEN n.n_rows > 0 THEN coalesce(m.n_missing, 0) / n.n_rows END AS null_fraction
  FROM cols c CROSS JOIN n LEFT JOIN m USING (column_name))
SELECT count(null_fraction)::BIGINT AS n_columns, avg(null_fraction) AS mean, stddev_samp(null_fraction) AS std,
       min(null_fraction) AS min, quantile_cont(null_fraction, 0.25) AS p25,
       quantile_cont(null_fraction, 0.5) AS p50, quantile_cont(null_fraction, 0.75) AS p75,
       max(null_fraction) AS max, count(*) FILTER (WHERE null_fraction > 0)::BIGINT AS n_with_missing
FROM fractions
