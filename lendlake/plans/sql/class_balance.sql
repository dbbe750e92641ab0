-- Relative frequency of each non-NULL label value.
SELECT target::BIGINT AS value, count(*)::BIGINT AS n,
       count(*) / sum(count(*)) OVER () AS proportion
FROM application_train
WHERE target IS NOT NULL
GROUP BY target
ORDER BY n DESC, value
