select
    hire_year,
    total_hired,
    total_hired - retained as exited_in_hire_year,
    retention_rate_percent
from (${reports/cohort_retention_curve})
where years_after = 0
order by 1
