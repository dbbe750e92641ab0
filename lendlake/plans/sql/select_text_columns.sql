-- The text columns of the applications table, in table order, every row kept.
SELECT name_contract_type, code_gender, flag_own_car, flag_own_realty, name_type_suite,
       name_income_type, name_education_type, name_family_status, name_housing_type,
       occupation_type, weekday_appr_process_start, organization_type, fondkapremont_mode,
       housetype_mode, wallsmaterial_mode, emergencystate_mode
FROM application_train
