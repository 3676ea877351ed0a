with attributes(attribute) as (
    select unnest([
        'Age', 'DailyRate', 'DistanceFromHome', 'Education', 'EmployeeCount',
        'EnvironmentSatisfaction', 'HourlyRate', 'JobInvolvement', 'JobLevel',
        'JobSatisfaction', 'MonthlyIncome', 'MonthlyRate', 'NumCompaniesWorked',
        'PercentSalaryHike', 'PerformanceRating', 'RelationshipSatisfaction', 'StandardHours',
        'StockOptionLevel', 'TotalWorkingYears', 'TrainingTimesLastYear', 'WorkLifeBalance',
        'YearsAtCompany', 'YearsInCurrentRole', 'YearsSinceLastPromotion',
        'YearsWithCurrManager'
    ])
),
observations as (
    from (select *, (Attrition = 'Yes' is true)::int as y from staging_hr_employee)
    unpivot include nulls (x for attribute in (
        Age, DailyRate, DistanceFromHome, Education, EmployeeCount, EnvironmentSatisfaction,
        HourlyRate, JobInvolvement, JobLevel, JobSatisfaction, MonthlyIncome, MonthlyRate,
        NumCompaniesWorked, PercentSalaryHike, PerformanceRating, RelationshipSatisfaction,
        StandardHours, StockOptionLevel, TotalWorkingYears, TrainingTimesLastYear,
        WorkLifeBalance, YearsAtCompany, YearsInCurrentRole, YearsSinceLastPromotion,
        YearsWithCurrManager
    ))
)
select
    attribute,
    count(x) as known_values,
    case when min(x) < max(x) and min(y) < max(y)
        then round(covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)), 4) + 0
    end as correlation
from attributes
left join observations using (attribute)
group by attribute
