-- Whether the star schema accepts an extract row.
coalesce(
    EmployeeNumber is not null
        and length(rtrim(Gender, ' ')) <= 10
        and length(rtrim(Department, ' ')) <= 50
        and length(rtrim(JobRole, ' ')) <= 50
        and PerformanceRating between 1 and 5,
    false
)
