(
    unpivot (
        select
            'dim_employee' as table_name,
            count() filter (length(rtrim(first_name, ' ')) > 50) as first_name,
            count() filter (length(rtrim(last_name, ' ')) > 50) as last_name,
            count() filter (length(rtrim(gender, ' ')) > 10) as gender,
            count() filter (length(rtrim(department, ' ')) > 50) as department,
            count() filter (length(rtrim(role, ' ')) > 50) as role,
            count() filter (length(rtrim(location, ' ')) > 50) as location
        from dim_employee
    ) on columns(* exclude table_name) into name column_name value violations
)
union all
(
    unpivot (
        select
            'retention_fact' as table_name,
            count() filter (length(rtrim(event_type, ' ')) > 10) as event_type
        from retention_fact
    ) on columns(* exclude table_name) into name column_name value violations
)
union all
(
    unpivot (
        select
            'staging_hr_employee' as table_name,
            count() filter (length(rtrim(Attrition, ' ')) > 10) as Attrition,
            count() filter (length(rtrim(BusinessTravel, ' ')) > 50) as BusinessTravel,
            count() filter (length(rtrim(Department, ' ')) > 50) as Department,
            count() filter (length(rtrim(EducationField, ' ')) > 50) as EducationField,
            count() filter (length(rtrim(Gender, ' ')) > 10) as Gender,
            count() filter (length(rtrim(JobRole, ' ')) > 100) as JobRole,
            count() filter (length(rtrim(MaritalStatus, ' ')) > 50) as MaritalStatus,
            count() filter (length(rtrim(Over18, ' ')) > 10) as Over18,
            count() filter (length(rtrim(OverTime, ' ')) > 10) as OverTime
        from staging_hr_employee
    ) on columns(* exclude table_name) into name column_name value violations
)
