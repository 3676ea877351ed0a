select department, count() as count from dim_employee where coalesce(department, '') = '' group by 1
