select
    Attrition,
    round(100 * sum(TrainingTimesLastYear) / count(TrainingTimesLastYear)) / 100
        as avg_training_times
from staging_hr_employee
group by all
order by 2 desc nulls first, 1 nulls last
