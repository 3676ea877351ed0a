select
    Department as department,
    round(100 * sum(DistanceFromHome) / count(DistanceFromHome)) / 100 as avg_distance_from_home
from staging_hr_employee
group by all
order by 2 desc nulls first, 1 nulls last
