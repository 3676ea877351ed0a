select
    load_id,
    concat_ws(
        ', ',
        if(max(listings) filter (EmployeeNumber notnull) > 1, 'EmployeeNumber primary_key', null),
        if(count(EmployeeNumber) < count(), 'EmployeeNumber not_null', null),
        if(count(Gender) < count(), 'Gender not_null', null),
        if(max(length(rtrim(Gender, ' '))) > 10, 'Gender length', null),
        if(count(Department) < count(), 'Department not_null', null),
        if(max(length(rtrim(Department, ' '))) > 50, 'Department length', null),
        if(count(JobRole) < count(), 'JobRole not_null', null),
        if(max(length(rtrim(JobRole, ' '))) > 50, 'JobRole length', null),
        if(count(PerformanceRating) < count(), 'PerformanceRating not_null', null),
        if(bool_or(PerformanceRating not between 1 and 5), 'PerformanceRating range', null)
    ) as reason,
    count() as records
from (${plans/delivered_records})
where not accepted
group by 1
