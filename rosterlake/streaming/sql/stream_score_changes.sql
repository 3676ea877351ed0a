select *, try(performance_score - previous_score) as score_change
from (
    select * exclude (perf_id), lead(performance_score) over newest_first as previous_score
    from (select distinct * from performance_fact where performance_score is not null)
    window newest_first as (partition by employee_id order by date_key desc, perf_id desc)
    qualify row_number() over newest_first = 1
)
