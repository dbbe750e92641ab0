-- Each column's ordinal, kind and non-missing count.
WITH cols AS (SELECT column_name, data_type, ordinal_position FROM information_schema.columns
         WHERE table_name = 'application_train'),
vals AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM application_train)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
m AS (SELECT v.column_name, count(*) FILTER (WHERE (v.value IS NULL OR (c.data_type = 'DOUBLE' AND v.value IN ('nan', '-nan')))) AS n_missing
      FROM vals v JOIN cols c USING (column_name) GROUP BY v.column_name),
n AS (SELECT count(*) AS n_rows FROM application_train)
SELECT c.ordinal_position::INTEGER AS ordinal, c.column_name, CASE c.data_type WHEN 'BIGINT' THEN 'int64' WHEN 'DOUBLE' THEN 'float64' ELSE 'object' END AS kind,
       (n.n_rows - coalesce(m.n_missing, 0))::BIGINT AS n_non_null
FROM cols c CROSS JOIN n LEFT JOIN m USING (column_name)
