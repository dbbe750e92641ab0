-- Longest value of each text column, in characters.
SELECT column_name, max(length(value))::INTEGER AS max_len
FROM (UNPIVOT (SELECT name_contract_type, code_gender, flag_own_car, flag_own_realty, name_type_suite,
                      name_income_type, name_education_type, name_family_status, name_housing_type,
                      occupation_type, weekday_appr_process_start, organization_type, fondkapremont_mode,
                      housetype_mode, wallsmaterial_mode, emergencystate_mode FROM application_train)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name
