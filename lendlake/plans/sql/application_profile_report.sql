-- The whole profile as (report, item, value): shape, kinds, fractions, top missing,
-- label balance, missingness summary and text lengths.
WITH cols AS (SELECT column_name, data_type, ordinal_position FROM information_schema.columns
         WHERE table_name = 'application_train'),
vals AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM application_train)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
m AS (SELECT v.column_name,
             count(*) FILTER (WHERE v.value IS NULL OR (c.data_type = 'DOUBLE' AND v.value IN ('nan', '-nan'))) AS n_missing,
             max(length(v.value)) FILTER (WHERE c.data_type = 'VARCHAR') AS max_len
      FROM vals v JOIN cols c USING (column_name) GROUP BY v.column_name),
n AS (SELECT count(*) AS n_rows FROM application_train),
fractions AS (
  SELECT c.column_name,
         CASE WHEN n.n_rows > 0 THEN coalesce(m.n_missing, 0) / n.n_rows END AS null_fraction
  FROM cols c CROSS JOIN n LEFT JOIN m USING (column_name)),
labels AS (SELECT target, count(*) AS k FROM application_train WHERE target IS NOT NULL GROUP BY target),
summary AS (
  SELECT count(null_fraction) AS n_columns, avg(null_fraction) AS mean, stddev_samp(null_fraction) AS std,
         min(null_fraction) AS min, quantile_cont(null_fraction, 0.25) AS p25,
         quantile_cont(null_fraction, 0.5) AS p50, quantile_cont(null_fraction, 0.75) AS p75,
         max(null_fraction) AS max, count(*) FILTER (WHERE null_fraction > 0) AS n_with_missing
  FROM fractions)
SELECT 'shape' AS report, 'n_rows' AS item, n_rows::DOUBLE AS value FROM n
UNION ALL SELECT 'shape', 'n_columns', (SELECT count(*) FROM cols)::DOUBLE
UNION ALL SELECT 'kind', CASE data_type WHEN 'BIGINT' THEN 'int64' WHEN 'DOUBLE' THEN 'float64' ELSE 'object' END,
                 count(*)::DOUBLE FROM cols GROUP BY 2
UNION ALL SELECT 'null_fraction', column_name, null_fraction FROM fractions
UNION ALL SELECT 'top_missing', column_name, null_fraction FROM (
  SELECT column_name, null_fraction,
         row_number() OVER (ORDER BY null_fraction DESC NULLS LAST, column_name) AS rank FROM fractions)
  WHERE rank <= 15
UNION ALL SELECT 'class_balance', target::VARCHAR, k / sum(k) OVER () FROM labels
UNION ALL SELECT 'missingness', unnest(['n_columns', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max', 'n_with_missing']),
                 unnest([n_columns::DOUBLE, mean, std, min, p25, p50, p75, max, n_with_missing::DOUBLE]) FROM summary
UNION ALL SELECT 'max_len', c.column_name, m.max_len::DOUBLE FROM cols c JOIN m USING (column_name)
  WHERE c.data_type = 'VARCHAR'
