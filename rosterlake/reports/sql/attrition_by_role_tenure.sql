select
    coalesce(band.label, '7+ years') as role_tenure_bucket,
    count() as total_employees,
    count() filter (Attrition = 'Yes') as total_exits,
    round(10000 * total_exits / total_employees) / 100 as attrition_rate_percent
from staging_hr_employee
asof left join (values (0, '< 1 year'), (3, '1-3 years'), (6, '4-6 years')) band(up_to, label)
    on YearsInCurrentRole <= band.up_to
group by 1
order by 1
