select
    coalesce(stored.employee_id, staged.EmployeeNumber) as employee_id,
    case
        when stored.employee_id is null then 'new'
        when staged.EmployeeNumber is null then 'absent'
        when stored.gender is distinct from staged.Gender
            or stored.department is distinct from staged.Department
            or stored.role is distinct from staged.JobRole then 'changed'
    end as status,
    stored.gender as stored_gender,
    staged.Gender as staged_gender,
    stored.department as stored_department,
    staged.Department as staged_department,
    stored.role as stored_role,
    staged.JobRole as staged_role
from dim_employee stored
full join staging_hr_employee staged on staged.EmployeeNumber = stored.employee_id
where status is not null
