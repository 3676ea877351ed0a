select
    coalesce(band.label, '10+ years') as tenure_bucket,
    round(100 * sum(performance_score) / count(performance_score)) / 100 as avg_performance_score
from staging_hr_employee
asof left join (
    values (0, '< 1 year'), (3, '1-3 years'), (6, '4-6 years'), (10, '7-10 years')
) band(up_to, label) on YearsAtCompany <= band.up_to
join performance_fact on employee_id = EmployeeNumber
group by 1
order by 1
