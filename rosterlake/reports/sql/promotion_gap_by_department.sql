select
    Department,
    round(100 * sum(YearsSinceLastPromotion) / count(YearsSinceLastPromotion)) / 100
        as avg_years_since_promotion
from staging_hr_employee
group by all
order by 2 desc nulls first, 1 nulls last
