select
    employee_id,
    50 * (performance_score < 3)::int
        + 30 * (YearsAtCompany < 2 is true)::int
        + 20 * (Attrition = 'Yes' is true)::int as churn_risk_score
from performance_fact
semi join dim_employee using (employee_id)
left join staging_hr_employee on EmployeeNumber = employee_id
where date_key = date '2025-08-31' and performance_score is not null
