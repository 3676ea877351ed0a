select
    fact.perf_id,
    fact.employee_id,
    fact.date_key,
    fact.performance_score,
    held.version_no,
    if(held.version_no is null, employee.department, held.department) as department,
    if(held.version_no is null, employee.role, held.role) as role,
    case
        when held.version_no is not null then 'history'
        when employee.employee_id is not null then 'dimension'
        else 'unknown'
    end as source
from (select distinct * from performance_fact) fact
asof left join (${plans/build_employee_history}) held
    on fact.employee_id = held.employee_id and fact.date_key >= held.valid_from
left join dim_employee employee on fact.employee_id = employee.employee_id
