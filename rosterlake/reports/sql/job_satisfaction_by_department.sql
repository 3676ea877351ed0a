select
    Department,
    round(100 * sum(JobSatisfaction) / count(JobSatisfaction)) / 100 as avg_job_satisfaction
from staging_hr_employee
group by all
order by 2 desc nulls first, 1 nulls last
