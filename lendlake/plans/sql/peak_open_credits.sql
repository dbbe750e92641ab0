WITH credits AS (
    SELECT sk_id_curr, days_credit AS first_day,
           CASE WHEN days_enddate_fact IS NULL OR isnan(days_enddate_fact) THEN 1e18
                ELSE greatest(days_enddate_fact, days_credit) END AS last_day,
           CASE WHEN amt_credit_sum IS NULL OR isnan(amt_credit_sum) THEN 0 ELSE amt_credit_sum END AS amount
    FROM bureau
    WHERE days_credit IS NOT NULL
), days AS (
    SELECT DISTINCT sk_id_curr, first_day AS day FROM credits
    UNION
    SELECT DISTINCT sk_id_curr, CAST(floor(last_day) AS BIGINT) + 1 FROM credits WHERE last_day < 1e18
), open AS (
    SELECT d.sk_id_curr, d.day, count(*) AS n, sum(c.amount) AS amount
    FROM days d
    JOIN credits c ON c.sk_id_curr IS NOT DISTINCT FROM d.sk_id_curr AND d.day BETWEEN c.first_day AND c.last_day
    GROUP BY ALL
), peaks AS (
    SELECT sk_id_curr, max(n) AS max_open, max(amount) AS max_amount FROM open GROUP BY sk_id_curr
), counted AS (
    SELECT sk_id_curr, count(*) AS n_credits FROM credits GROUP BY sk_id_curr
)
SELECT p.sk_id_curr, c.n_credits, p.max_open, min(o.day) AS max_open_day, p.max_amount
FROM peaks p
JOIN counted c ON c.sk_id_curr IS NOT DISTINCT FROM p.sk_id_curr
JOIN open o ON o.sk_id_curr IS NOT DISTINCT FROM p.sk_id_curr AND o.n = p.max_open
GROUP BY ALL
