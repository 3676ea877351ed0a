select count() - count(nullif(gender, '')) as missing_gender from dim_employee
