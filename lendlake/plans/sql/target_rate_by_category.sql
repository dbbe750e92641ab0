-- Default rate per value (NULL included) of every text column, over labelled rows.
WITH labelled AS (
  SELECT target, name_contract_type, code_gender, flag_own_car, flag_own_realty, name_type_suite,
         name_income_type, name_education_type, name_family_status, name_housing_type, occupation_type,
         weekday_appr_process_start, organization_type, fondkapremont_mode, housetype_mode,
         wallsmaterial_mode, emergencystate_mode
  FROM application_train WHERE target IS NOT NULL),
long_form AS (
  SELECT * FROM labelled UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (target)))))
SELECT column_name, value, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE target = 1)::BIGINT AS n_default,
       count(*) FILTER (WHERE target = 1) / count(*) AS default_rate
FROM long_form
GROUP BY column_name, value
