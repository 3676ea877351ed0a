select
    month,
    exits,
    round(100 * list_sum(latest_counts[:3]) / len(latest_counts[:3])) / 100 as rolling_3m_avg_exits
from (${reports/exit_months})
order by 1
