-- Point-of-sale and cash loan snapshots, per applicant.
WITH d AS (SELECT DISTINCT * FROM pos_cash_balance)
SELECT sk_id_curr, count(DISTINCT sk_id_prev)::BIGINT AS pos_n_loans, count(*)::BIGINT AS pos_n_months,
       max(sk_dpd)::BIGINT AS pos_max_dpd, count(*) FILTER (WHERE sk_dpd > 0) / count(*) AS pos_dpd_month_share
FROM d GROUP BY sk_id_curr
