select
    month,
    exits as attrition_count,
    list_sum(latest_counts[:12])::bigint as rolling_12_month_attrition
from (${reports/exit_months})
order by 1
