with days as (
    select EmployeeNumber, extract_date, Gender, Department, JobRole
    from (${plans/delivered_records})
    where fit
    qualify record_id = max(record_id) over (partition by EmployeeNumber, extract_date)
),
starts as (
    select days.*
    from days
    asof left join days earlier
        on days.EmployeeNumber = earlier.EmployeeNumber and days.extract_date > earlier.extract_date
    where (days.Gender, days.Department, days.JobRole)
        is distinct from (earlier.Gender, earlier.Department, earlier.JobRole)
)
select
    EmployeeNumber as employee_id,
    (row_number() over history)::int as version_no,
    Gender as gender,
    Department as department,
    JobRole as role,
    extract_date as valid_from,
    lead(extract_date) over history as valid_to
from starts
window history as (partition by EmployeeNumber order by extract_date)
