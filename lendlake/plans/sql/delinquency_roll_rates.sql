WITH statuses AS (
    SELECT DISTINCT sk_id_bureau, months_balance, trim(status, E' \t\n\r') AS status FROM bureau_balance
),
types AS (SELECT DISTINCT sk_id_bureau, credit_type FROM bureau),
counted AS (
    SELECT t.credit_type, a.status AS from_status, b.status AS to_status, count(*) AS n
    FROM statuses a
    JOIN statuses b ON b.sk_id_bureau = a.sk_id_bureau AND b.months_balance = a.months_balance + 1
    LEFT JOIN types t ON t.sk_id_bureau = a.sk_id_bureau
    GROUP BY ALL
)
SELECT credit_type, from_status, to_status, n,
       n / sum(n) OVER (PARTITION BY credit_type, from_status) AS share
FROM counted
