select
    Department,
    round(100 * sum(DailyRate) / count(DailyRate)) / 100 as avg_daily_rate
from staging_hr_employee
group by all
order by 2 desc nulls first, 1 nulls last
