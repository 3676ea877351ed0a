with days as (
    select employee_id, event_date, arg_max(event_type, event_id) as event_type
    from retention_fact
    where event_type in ('hire', 'exit')
    group by all
),
spells as (
    select
        hires.employee_id,
        min(hires.event_date) as start_date,
        max(hires.event_date) as last_active_date,
        exits.event_date as exit_date
    from (from days where event_type = 'hire') hires
    asof left join (from days where event_type = 'exit') exits
        on hires.employee_id = exits.employee_id and hires.event_date < exits.event_date
    group by all
    union all
    select employee_id, null, null, min(event_date)
    from days
    group by employee_id
    having arg_min(event_type, event_date) = 'exit'
)
select
    employee_id,
    (row_number() over (partition by employee_id order by start_date nulls first))::int as spell_no,
    start_date,
    last_active_date,
    exit_date
from spells
