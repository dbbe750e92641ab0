-- Rows and columns of the applications table.
SELECT count(*)::BIGINT AS n_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'application_train')::INTEGER AS n_columns
FROM application_train
