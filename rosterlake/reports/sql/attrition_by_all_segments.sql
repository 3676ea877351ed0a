with segments as (
    from (select columns(*)::varchar from staging_hr_employee)
    unpivot include nulls (segment for attribute in (
        Department, Gender, OverTime, MaritalStatus, EducationField, Education, StockOptionLevel,
        BusinessTravel
    ))
)
select
    attribute,
    segment,
    count() as total_employees,
    count() filter (Attrition = 'Yes') as attrition_count,
    round(10000 * attrition_count / total_employees) / 100 as attrition_rate_percent
from segments
group by 1, 2
