-- Key presence, uniqueness and overlap with the stored (test) applicants.
WITH k AS (SELECT sk_id_curr AS k, count(*) AS c FROM application_train GROUP BY sk_id_curr),
     s AS (SELECT DISTINCT sk_id_curr AS k FROM application_test WHERE sk_id_curr IS NOT NULL),
     r AS (
       SELECT coalesce(sum(c), 0)::BIGINT AS n_rows,
              count(k.k)::BIGINT AS n_keys,
              coalesce(sum(CASE WHEN k.k IS NULL THEN c END), 0)::BIGINT AS n_null,
              count(*) FILTER (WHERE k.k IS NOT NULL AND s.k IS NOT NULL)::BIGINT AS n_already_stored,
              coalesce(max(c), 0) <= 1 AS is_unique
       FROM k LEFT JOIN s ON k.k = s.k)
SELECT *, is_unique AND n_null = 0 AND n_already_stored = 0 AS passed FROM r
