select month, exits, rolling_12_month_attrition, rolling_3m_avg_exits
from (${reports/rolling_year_attrition})
join (${reports/smoothed_monthly_exits}) using (month)
