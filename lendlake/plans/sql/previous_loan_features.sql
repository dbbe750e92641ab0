-- Earlier applications at this lender, per applicant.
SELECT sk_id_curr, count(*)::BIGINT AS prev_n,
       count(*) FILTER (WHERE name_contract_status = 'Approved') / count(*) AS prev_share_approved,
       count(*) FILTER (WHERE name_contract_status = 'Refused') / count(*) AS prev_share_refused,
       avg(amt_credit) AS prev_mean_credit,
       arg_max_null(name_contract_status, (days_decision IS NOT NULL, coalesce(days_decision, 0), sk_id_prev)) AS prev_latest_status
FROM previous_application GROUP BY sk_id_curr
