-- Credits at other lenders and their monthly status, per applicant.
WITH m AS (
  SELECT sk_id_bureau, months_balance,
         max(CASE WHEN trim(status) IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END) AS late,
         max(CASE WHEN regexp_full_match(trim(status), '[0-5]') THEN trim(status)::INTEGER END) AS worst
  FROM bureau_balance GROUP BY sk_id_bureau, months_balance),
r AS (SELECT sk_id_bureau, count(*) AS n_months, sum(late) AS n_late, max(worst) AS worst
      FROM m GROUP BY sk_id_bureau),
a AS (
  SELECT b.sk_id_curr, count(*) AS n, count(*) FILTER (WHERE lower(trim(b.credit_active)) = 'active') AS n_active,
         sum(b.amt_credit_sum) AS credit_sum, sum(b.amt_credit_sum_debt) AS debt_sum,
         max(b.amt_credit_max_overdue) AS max_overdue, coalesce(sum(r.n_months), 0) AS n_months,
         sum(r.n_late) AS n_late, max(r.worst) AS worst
  FROM bureau b LEFT JOIN r ON b.sk_id_bureau = r.sk_id_bureau GROUP BY b.sk_id_curr)
SELECT sk_id_curr, n::BIGINT AS bureau_n_credits, n_active::BIGINT AS bureau_n_active,
       credit_sum AS bureau_credit_sum, debt_sum AS bureau_debt_sum,
       CASE WHEN credit_sum <> 0 THEN debt_sum / credit_sum END AS bureau_debt_ratio,
       max_overdue AS bureau_max_overdue, n_months::BIGINT AS bureau_n_months,
       CASE WHEN n_months > 0 THEN n_late / n_months END AS bureau_late_month_share,
       worst::INTEGER AS bureau_worst_status
FROM a
