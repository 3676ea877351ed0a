with records as (from extract_history where EmployeeNumber is not null),
states as (
    select
        day,
        EmployeeNumber,
        first(Attrition is distinct from 'Yes' order by extract_date desc, record_id desc) as active,
        first(Department order by extract_date desc, record_id desc) as place
    from (select distinct extract_date as day from records)
    join records on extract_date <= day
    group by day, EmployeeNumber
),
steps as (
    select *, lag(active, 1, false) over history as was_active, lag(place) over history as old_place
    from states
    window history as (partition by EmployeeNumber order by day)
),
sides as (
    select *, place as Department, true as closing from steps where active
    union all
    select *, old_place, false from steps where was_active
)
select
    day as extract_date,
    Department,
    count() filter (not closing) as opening_headcount,
    count() filter (not was_active) as joiners,
    count() filter (closing and was_active and place is distinct from old_place) as transfers_in,
    count() filter (not closing and active and place is distinct from old_place) as transfers_out,
    count() filter (not active) as leavers,
    count() filter (closing) as closing_headcount
from sides
group by day, Department
