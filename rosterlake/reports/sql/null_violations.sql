with counts as (
    select
        'dim_employee' as table_name,
        count() - count(columns(['gender', 'department', 'role']))
    from dim_employee
    union all by name
    select
        'dim_time' as table_name,
        count() - count(columns(['year', 'quarter', 'month', 'day', 'day_of_week']))
    from dim_time
    union all by name
    select
        'performance_fact' as table_name,
        count() - count(columns(['employee_id', 'date_key', 'performance_score']))
    from performance_fact
    union all by name
    select
        'retention_fact' as table_name,
        count() - count(columns(['employee_id', 'event_date', 'event_type']))
    from retention_fact
)
unpivot counts on columns(* exclude table_name) into name column_name value violations
