select
    Department,
    round(100 * sum(PerformanceRating) / count(PerformanceRating)) / 100 as avg_performance_rating
from staging_hr_employee
group by all
order by 2 desc nulls first, 1 nulls last
