-- The summary of a warehouse into which all of extract_history has been replayed.
select
    load_id,
    if(accepted, 'loaded', 'refused') as status,
    count() as records,
    count() filter (load_id = first_load) as new_employees,
    count() filter (accepted) as score_rows,
    count() filter (accepted) as event_rows,
    count() filter (accepted and Attrition = 'Yes') as exit_events
from (
    select *, min(load_id) filter (accepted) over (partition by EmployeeNumber) as first_load
    from (${plans/delivered_records})
)
group by load_id, accepted
