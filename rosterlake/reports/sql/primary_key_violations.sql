from (
    select 'staging_hr_employee', 'EmployeeNumber', count()
    from (
        from staging_hr_employee
        qualify count(EmployeeNumber) over (partition by EmployeeNumber) <> 1
    )
    union all
    select 'dim_employee', 'employee_id', count()
    from (from dim_employee qualify count(employee_id) over (partition by employee_id) <> 1)
    union all
    select 'dim_time', 'date_key', count()
    from (from dim_time qualify count(date_key) over (partition by date_key) <> 1)
    union all
    select 'performance_fact', 'perf_id', count()
    from (from performance_fact qualify count(perf_id) over (partition by perf_id) <> 1)
    union all
    select 'retention_fact', 'event_id', count()
    from (from retention_fact qualify count(event_id) over (partition by event_id) <> 1)
) audit(table_name, column_name, violations)
