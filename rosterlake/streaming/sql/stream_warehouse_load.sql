select
    EmployeeNumber as employee_id,
    first(Gender order by record_id) as gender,
    first(Department order by record_id) as department,
    first(JobRole order by record_id) as role,
    first(estimate order by record_id) filter (estimate is not null) as hire_date,
    count() as score_rows,
    sum(PerformanceRating)::bigint as score_sum,
    count() filter (Attrition is distinct from 'Yes') as hire_events,
    count() filter (Attrition = 'Yes') as exit_events
from (${plans/delivered_records})
where fit
group by 1
