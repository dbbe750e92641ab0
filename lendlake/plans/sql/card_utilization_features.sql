-- Credit card use, per applicant.
WITH d AS (SELECT DISTINCT * FROM credit_card_balance),
u AS (SELECT *, CASE WHEN amt_credit_limit_actual <> 0 THEN amt_balance / amt_credit_limit_actual END AS util FROM d)
SELECT sk_id_curr, count(*)::BIGINT AS card_n_months, avg(util) AS card_mean_utilization,
       max(util) AS card_max_utilization,
       arg_max_null(util, (months_balance, sk_id_prev)) AS card_latest_utilization,
       CASE WHEN count(*) FILTER (WHERE amt_credit_limit_actual > 0) > 0 THEN
         count(*) FILTER (WHERE amt_credit_limit_actual > 0 AND amt_balance > amt_credit_limit_actual)
         / count(*) FILTER (WHERE amt_credit_limit_actual > 0) END AS card_over_limit_share
FROM u GROUP BY sk_id_curr
