select
    EducationField,
    count() as total_employees,
    count() filter (Attrition = 'Yes') as attrited_employees,
    round(10000 * attrited_employees / total_employees) / 100 as attrition_rate_percent
from staging_hr_employee
group by 1
order by 4 desc, 1 nulls last
