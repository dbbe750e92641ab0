-- Columns of the typed staging table and its row count (created empty).
SELECT ordinal_position::INTEGER AS ordinal, column_name,
       CASE WHEN column_name = 'sk_id_curr' THEN 'bigint'
            WHEN column_name = 'target' THEN 'smallint'
            WHEN data_type = 'BIGINT' THEN 'bigint'
            WHEN data_type = 'DOUBLE' THEN 'decimal(14,3)'
            ELSE 'string' END AS data_type,
       column_name NOT IN ('sk_id_curr', 'target') AS nullable,
       0::BIGINT AS n_rows
FROM information_schema.columns WHERE table_name = 'application_train'
