select
    MaritalStatus,
    round(100 * sum(HourlyRate) / count(HourlyRate)) / 100 as avg_hourly_rate
from staging_hr_employee
group by all
order by 2 desc nulls first, 1 nulls last
