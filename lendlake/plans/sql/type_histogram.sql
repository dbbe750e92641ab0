-- Columns per kind, largest count first.
SELECT CASE c.data_type WHEN 'BIGINT' THEN 'int64' WHEN 'DOUBLE' THEN 'float64' ELSE 'object' END AS kind, count(*)::BIGINT AS n_columns
FROM information_schema.columns c WHERE c.table_name = 'application_train'
GROUP BY kind ORDER BY n_columns DESC, kind
