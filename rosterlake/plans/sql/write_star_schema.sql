from (
    select 'staging_hr_employee', count() from staging_hr_employee
    union all
    select 'dim_employee', count() from dim_employee
    union all
    select 'dim_time', count() from dim_time
    union all
    select 'performance_fact', count() from performance_fact
    union all
    select 'retention_fact', count() from retention_fact
) sizes(table_name, row_count)
