WITH months AS (
    SELECT sk_id_bureau, months_balance,
           max(CASE WHEN regexp_full_match(trim(status, E' \t\n\v\f\r'), '[0-5]')
                    THEN CAST(trim(status, E' \t\n\v\f\r') AS INTEGER) END) AS delay
    FROM bureau_balance
    GROUP BY ALL
), known AS (
    SELECT p.sk_id_prev, m.sk_id_bureau, arg_max(coalesce(m.delay, -1), m.months_balance) AS delay
    FROM (SELECT DISTINCT sk_id_prev, sk_id_curr, days_decision FROM previous_application) p
    JOIN (SELECT DISTINCT sk_id_curr, sk_id_bureau FROM bureau) b USING (sk_id_curr)
    JOIN months m ON m.sk_id_bureau = b.sk_id_bureau AND 30 * m.months_balance <= p.days_decision
    GROUP BY ALL
), counted AS (
    SELECT sk_id_prev, count(*) AS n_known, count(*) FILTER (delay >= 1) AS n_late,
           max(delay) FILTER (delay >= 0) AS worst_status
    FROM known
    GROUP BY sk_id_prev
)
SELECT DISTINCT p.sk_id_prev,
       CASE WHEN p.days_decision IS NOT NULL THEN coalesce(n_known, 0) END AS n_known,
       CASE WHEN p.days_decision IS NOT NULL THEN coalesce(n_late, 0) END AS n_late,
       worst_status
FROM previous_application p
LEFT JOIN counted c USING (sk_id_prev)
