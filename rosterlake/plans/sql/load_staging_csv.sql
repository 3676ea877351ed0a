with records as (${reports/csv_records}),
sound as (
    from records
    qualify count(reason) over (partition by file_name) = 0
),
resent as (
    select later.file_name
    from sound later
    join sound earlier using (employee_id)
    where earlier.file_name < later.file_name
)
select
    cells[1]::int as Age,
    cells[2] as Attrition,
    cells[3] as BusinessTravel,
    cells[4]::int as DailyRate,
    cells[5] as Department,
    cells[6]::int as DistanceFromHome,
    cells[7]::int as Education,
    cells[8] as EducationField,
    cells[9]::int as EmployeeCount,
    cells[10]::bigint as EmployeeNumber,
    cells[11]::int as EnvironmentSatisfaction,
    cells[12] as Gender,
    cells[13]::int as HourlyRate,
    cells[14]::int as JobInvolvement,
    cells[15]::int as JobLevel,
    cells[16] as JobRole,
    cells[17]::int as JobSatisfaction,
    cells[18] as MaritalStatus,
    cells[19]::int as MonthlyIncome,
    cells[20]::int as MonthlyRate,
    cells[21]::int as NumCompaniesWorked,
    cells[22] as Over18,
    cells[23] as OverTime,
    cells[24]::int as PercentSalaryHike,
    cells[25]::int as PerformanceRating,
    cells[26]::int as RelationshipSatisfaction,
    cells[27]::int as StandardHours,
    cells[28]::int as StockOptionLevel,
    cells[29]::int as TotalWorkingYears,
    cells[30]::int as TrainingTimesLastYear,
    cells[31]::int as WorkLifeBalance,
    cells[32]::int as YearsAtCompany,
    cells[33]::int as YearsInCurrentRole,
    cells[34]::int as YearsSinceLastPromotion,
    cells[35]::int as YearsWithCurrManager
from sound
anti join resent using (file_name)
