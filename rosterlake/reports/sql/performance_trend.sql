select * exclude (perf_id), try(performance_score - prev_month_score) as month_score_diff
from (
    select *, lag(performance_score) over history as prev_month_score
    from performance_fact
    where date_key >= date '2025-02-28'
    window history as (partition by employee_id order by date_key, perf_id)
)
