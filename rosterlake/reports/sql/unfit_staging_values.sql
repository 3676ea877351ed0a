with verdicts as (
    select
        EmployeeNumber as employee_id,
        if(Gender is null, 'not_null', if(length(rtrim(Gender, ' ')) > 10, 'length', null))
            as Gender,
        if(Department is null, 'not_null', if(length(rtrim(Department, ' ')) > 50, 'length', null))
            as Department,
        if(JobRole is null, 'not_null', if(length(rtrim(JobRole, ' ')) > 50, 'length', null))
            as JobRole,
        case
            when PerformanceRating is null then 'not_null'
            when PerformanceRating not between 1 and 5 then 'range'
        end as PerformanceRating
    from staging_hr_employee
)
unpivot verdicts on columns(* exclude employee_id) into name column_name value rule
