with employees as (
    select
        employee_id,
        case
            when gender is null or department is null or role is null then 'not_null'
            when length(rtrim(gender, ' ')) > 10 then 'length'
            when list_max([length(rtrim(value, ' '))
                for value in [first_name, last_name, department, role, location]]) > 50 then 'length'
            else 'kept'
        end as outcome
    from dim_employee
),
facts as (
    select
        'performance_fact' as table_name,
        perf_id as id,
        employee_id,
        date_key,
        case
            when performance_score is null then 'not_null'
            when performance_score not between 1 and 5 then 'range'
        end as fault
    from performance_fact
    union all
    select
        'retention_fact',
        event_id,
        employee_id,
        event_date,
        case when length(rtrim(event_type, ' ')) > 10 then 'length' end
    from retention_fact
),
judged as (
    select
        table_name,
        date_key,
        case
            when row_number() over (partition by table_name, id) > 1 then 'repeated_key'
            when fault is not null then fault
            when employee_id in (select employee_id from employees where outcome = 'kept') then 'kept'
            else 'foreign_key'
        end as outcome
    from facts
)
select table_name, outcome, count() as row_count
from (
    select table_name, outcome from judged
    union all select 'dim_employee', outcome from employees
    union all select 'dim_time', 'kept' from dim_time
    union all select 'dim_time', 'added'
    from (select date_key from judged where outcome = 'kept' except select date_key from dim_time)
)
group by all
