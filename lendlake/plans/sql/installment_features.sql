-- Instalment payment behaviour, per applicant.
WITH d AS (SELECT DISTINCT * FROM installments_payments),
i AS (
  SELECT sk_id_curr, sk_id_prev, num_instalment_version, num_instalment_number,
         count(*) AS n_rows, count(days_entry_payment - days_instalment) AS paid_rows,
         count(*) FILTER (WHERE days_entry_payment - days_instalment > 0) AS late_rows,
         sum(CASE WHEN days_entry_payment - days_instalment > 0 THEN days_entry_payment - days_instalment
                  WHEN days_entry_payment - days_instalment IS NOT NULL THEN 0 END) AS late_days,
         max(days_entry_payment - days_instalment) AS max_late,
         sum(amt_payment) AS paid, max(amt_instalment) AS due,
         count(*) FILTER (WHERE amt_payment IS NULL) AS unpaid
  FROM d GROUP BY sk_id_curr, sk_id_prev, num_instalment_version, num_instalment_number)
SELECT sk_id_curr, sum(n_rows)::BIGINT AS inst_n_payments, count(*)::BIGINT AS inst_n_instalments,
       CASE WHEN sum(paid_rows) > 0 THEN sum(late_rows) / sum(paid_rows) END AS inst_late_share,
       CASE WHEN sum(paid_rows) > 0 THEN sum(late_days) / sum(paid_rows) END AS inst_mean_days_late,
       max(max_late) AS inst_max_days_late,
       CASE WHEN sum(due) <> 0 THEN sum(paid) / sum(due) END AS inst_paid_over_due,
       sum(unpaid)::BIGINT AS inst_n_unpaid
FROM i GROUP BY sk_id_curr
