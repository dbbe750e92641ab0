-- Confusion counts and cost per threshold of the fixed model on labelled applicants.
WITH d AS (SELECT DISTINCT * FROM application_train WHERE sk_id_curr IS NOT NULL),
one AS (SELECT * FROM d WHERE sk_id_curr IN (SELECT sk_id_curr FROM d GROUP BY sk_id_curr HAVING count(*) = 1)),
c AS (SELECT *,
        CASE WHEN isnan(amt_income_total) THEN NULL ELSE amt_income_total END AS inc,
        CASE WHEN isnan(amt_credit) THEN NULL ELSE amt_credit END AS cred,
        CASE WHEN isnan(amt_annuity) THEN NULL ELSE amt_annuity END AS ann,
        CASE WHEN isnan(amt_goods_price) THEN NULL ELSE amt_goods_price END AS goods,
        CASE WHEN isnan(ext_source_1) THEN NULL ELSE ext_source_1 END AS e1,
        CASE WHEN isnan(ext_source_2) THEN NULL ELSE ext_source_2 END AS e2,
        CASE WHEN isnan(ext_source_3) THEN NULL ELSE ext_source_3 END AS e3
      FROM one),
app AS (
SELECT sk_id_curr, target, name_contract_type, code_gender, name_income_type, name_education_type,
       amt_income_total, amt_credit,
       CASE WHEN inc <> 0 THEN cred / inc END AS credit_income_ratio,
       CASE WHEN inc <> 0 THEN ann / inc END AS annuity_income_ratio,
       CASE WHEN cred <> 0 THEN ann / cred END AS annuity_credit_ratio,
       CASE WHEN cred <> 0 THEN goods / cred END AS goods_credit_ratio,
       -days_birth / 365.25::DOUBLE AS age_years,
       CASE WHEN days_employed <> 365243 THEN -days_employed / 365.25::DOUBLE END AS employed_years,
       ext_source_1, ext_source_2, ext_source_3,
       (coalesce(e1, 0) + coalesce(e2, 0) + coalesce(e3, 0))
         / nullif((e1 IS NOT NULL)::INT + (e2 IS NOT NULL)::INT + (e3 IS NOT NULL)::INT, 0) AS ext_source_mean,
       ((e1 IS NULL)::INT + (e2 IS NULL)::INT + (e3 IS NULL)::INT)::INTEGER AS n_ext_missing
FROM c
),
bur_m AS (
  SELECT sk_id_bureau, months_balance,
         max(CASE WHEN trim(status) IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END) AS late,
         max(CASE WHEN regexp_full_match(trim(status), '[0-5]') THEN trim(status)::INTEGER END) AS worst
  FROM bureau_balance GROUP BY sk_id_bureau, months_balance),
bur_r AS (SELECT sk_id_bureau, count(*) AS n_months, sum(late) AS n_late, max(worst) AS worst
      FROM bur_m GROUP BY sk_id_bureau),
bur_a AS (
  SELECT b.sk_id_curr, count(*) AS n, count(*) FILTER (WHERE lower(trim(b.credit_active)) = 'active') AS n_active,
         sum(b.amt_credit_sum) AS credit_sum, sum(b.amt_credit_sum_debt) AS debt_sum,
         max(b.amt_credit_max_overdue) AS max_overdue, coalesce(sum(bur_r.n_months), 0) AS n_months,
         sum(bur_r.n_late) AS n_late, max(bur_r.worst) AS worst
  FROM bureau b LEFT JOIN bur_r ON b.sk_id_bureau = bur_r.sk_id_bureau GROUP BY b.sk_id_curr),
bur AS (
SELECT sk_id_curr, n::BIGINT AS bureau_n_credits, n_active::BIGINT AS bureau_n_active,
       credit_sum AS bureau_credit_sum, debt_sum AS bureau_debt_sum,
       CASE WHEN credit_sum <> 0 THEN debt_sum / credit_sum END AS bureau_debt_ratio,
       max_overdue AS bureau_max_overdue, n_months::BIGINT AS bureau_n_months,
       CASE WHEN n_months > 0 THEN n_late / n_months END AS bureau_late_month_share,
       worst::INTEGER AS bureau_worst_status
FROM bur_a
),
prev AS (
SELECT sk_id_curr, count(*)::BIGINT AS prev_n,
       count(*) FILTER (WHERE name_contract_status = 'Approved') / count(*) AS prev_share_approved,
       count(*) FILTER (WHERE name_contract_status = 'Refused') / count(*) AS prev_share_refused,
       avg(amt_credit) AS prev_mean_credit,
       arg_max_null(name_contract_status, (days_decision IS NOT NULL, coalesce(days_decision, 0), sk_id_prev)) AS prev_latest_status
FROM previous_application GROUP BY sk_id_curr
),
pos_d AS (SELECT DISTINCT * FROM pos_cash_balance),
pos AS (
SELECT sk_id_curr, count(DISTINCT sk_id_prev)::BIGINT AS pos_n_loans, count(*)::BIGINT AS pos_n_months,
       max(sk_dpd)::BIGINT AS pos_max_dpd, count(*) FILTER (WHERE sk_dpd > 0) / count(*) AS pos_dpd_month_share
FROM pos_d GROUP BY sk_id_curr
),
inst_d AS (SELECT DISTINCT * FROM installments_payments),
inst_i AS (
  SELECT sk_id_curr, sk_id_prev, num_instalment_version, num_instalment_number,
         count(*) AS n_rows, count(days_entry_payment - days_instalment) AS paid_rows,
         count(*) FILTER (WHERE days_entry_payment - days_instalment > 0) AS late_rows,
         sum(CASE WHEN days_entry_payment - days_instalment > 0 THEN days_entry_payment - days_instalment
                  WHEN days_entry_payment - days_instalment IS NOT NULL THEN 0 END) AS late_days,
         max(days_entry_payment - days_instalment) AS max_late,
         sum(amt_payment) AS paid, max(amt_instalment) AS due,
         count(*) FILTER (WHERE amt_payment IS NULL) AS unpaid
  FROM inst_d GROUP BY sk_id_curr, sk_id_prev, num_instalment_version, num_instalment_number),
inst AS (
SELECT sk_id_curr, sum(n_rows)::BIGINT AS inst_n_payments, count(*)::BIGINT AS inst_n_instalments,
       CASE WHEN sum(paid_rows) > 0 THEN sum(late_rows) / sum(paid_rows) END AS inst_late_share,
       CASE WHEN sum(paid_rows) > 0 THEN sum(late_days) / sum(paid_rows) END AS inst_mean_days_late,
       max(max_late) AS inst_max_days_late,
       CASE WHEN sum(due) <> 0 THEN sum(paid) / sum(due) END AS inst_paid_over_due,
       sum(unpaid)::BIGINT AS inst_n_unpaid
FROM inst_i GROUP BY sk_id_curr
),
card_d AS (SELECT DISTINCT * FROM credit_card_balance),
card_u AS (SELECT *, CASE WHEN amt_credit_limit_actual <> 0 THEN amt_balance / amt_credit_limit_actual END AS util FROM card_d),
card AS (
SELECT sk_id_curr, count(*)::BIGINT AS card_n_months, avg(util) AS card_mean_utilization,
       max(util) AS card_max_utilization,
       arg_max_null(util, (months_balance, sk_id_prev)) AS card_latest_utilization,
       CASE WHEN count(*) FILTER (WHERE amt_credit_limit_actual > 0) > 0 THEN
         count(*) FILTER (WHERE amt_credit_limit_actual > 0 AND amt_balance > amt_credit_limit_actual)
         / count(*) FILTER (WHERE amt_credit_limit_actual > 0) END AS card_over_limit_share
FROM card_u GROUP BY sk_id_curr
),
features AS (
SELECT app.*,
       coalesce(bur.bureau_n_credits, 0)::BIGINT AS bureau_n_credits,
       coalesce(bur.bureau_n_active, 0)::BIGINT AS bureau_n_active,
       bur.bureau_credit_sum,
       bur.bureau_debt_sum,
       bur.bureau_debt_ratio,
       bur.bureau_max_overdue,
       coalesce(bur.bureau_n_months, 0)::BIGINT AS bureau_n_months,
       bur.bureau_late_month_share,
       bur.bureau_worst_status,
       coalesce(prev.prev_n, 0)::BIGINT AS prev_n,
       prev.prev_share_approved,
       prev.prev_share_refused,
       prev.prev_mean_credit,
       prev.prev_latest_status,
       coalesce(pos.pos_n_loans, 0)::BIGINT AS pos_n_loans,
       coalesce(pos.pos_n_months, 0)::BIGINT AS pos_n_months,
       pos.pos_max_dpd,
       pos.pos_dpd_month_share,
       coalesce(inst.inst_n_payments, 0)::BIGINT AS inst_n_payments,
       coalesce(inst.inst_n_instalments, 0)::BIGINT AS inst_n_instalments,
       inst.inst_late_share,
       inst.inst_mean_days_late,
       inst.inst_max_days_late,
       inst.inst_paid_over_due,
       coalesce(inst.inst_n_unpaid, 0)::BIGINT AS inst_n_unpaid,
       coalesce(card.card_n_months, 0)::BIGINT AS card_n_months,
       card.card_mean_utilization,
       card.card_max_utilization,
       card.card_latest_utilization,
       card.card_over_limit_share
FROM app
LEFT JOIN bur ON bur.sk_id_curr = app.sk_id_curr
LEFT JOIN prev ON prev.sk_id_curr = app.sk_id_curr
LEFT JOIN pos ON pos.sk_id_curr = app.sk_id_curr
LEFT JOIN inst ON inst.sk_id_curr = app.sk_id_curr
LEFT JOIN card ON card.sk_id_curr = app.sk_id_curr

),
scored AS (
  SELECT sk_id_curr, target,
         -1.0 - 3.0 * coalesce(ext_source_mean, 0.5) + 0.1 * coalesce(credit_income_ratio, 3.0) + 0.5 * coalesce(inst_late_share, 0.0) AS logit
  FROM features),
thresholds AS (SELECT unnest([0.05, 0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40, 0.45, 0.50]) AS threshold)
SELECT threshold::DOUBLE AS threshold,
       count(*) FILTER (WHERE p >= threshold AND target = 1)::BIGINT AS tp,
       count(*) FILTER (WHERE p >= threshold AND target <> 1)::BIGINT AS fp,
       count(*) FILTER (WHERE p < threshold AND target <> 1)::BIGINT AS tn,
       count(*) FILTER (WHERE p < threshold AND target = 1)::BIGINT AS fn,
       (count(*) FILTER (WHERE p >= threshold AND target <> 1)
        + 5 * count(*) FILTER (WHERE p < threshold AND target = 1))::DOUBLE AS total_cost
FROM thresholds, (SELECT target, 1 / (1 + exp(-logit)) AS p FROM scored WHERE target IS NOT NULL)
GROUP BY threshold
