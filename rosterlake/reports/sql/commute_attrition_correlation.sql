select
    case when min(x) < max(x) and min(y) < max(y)
        then round(covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)), 2) + 0
    end as corr_distance_attrition
from (select DistanceFromHome as x, (Attrition = 'Yes' is true)::int as y from staging_hr_employee)
