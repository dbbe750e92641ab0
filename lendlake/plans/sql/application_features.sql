-- Per-applicant ratios, ages and score summary; copies once, keys with differing rows left out.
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
      FROM one)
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
