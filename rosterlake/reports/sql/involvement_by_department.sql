select
    Department,
    round(100 * sum(JobInvolvement) / count(JobInvolvement)) / 100 as avg_job_involvement
from staging_hr_employee
group by all
order by 2 desc nulls first, 1 nulls last
