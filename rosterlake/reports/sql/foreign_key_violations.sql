from (
    select 'performance_fact', 'employee_id', count(employee_id)
    from performance_fact anti join dim_employee using (employee_id)
    union all
    select 'performance_fact', 'date_key', count(date_key)
    from performance_fact anti join dim_time using (date_key)
    union all
    select 'retention_fact', 'employee_id', count(employee_id)
    from retention_fact anti join dim_employee using (employee_id)
    union all
    select 'retention_fact', 'event_date', count(event_date)
    from retention_fact anti join dim_time on date_key = event_date
) audit(table_name, column_name, violations)
