-- Each month that has exits, with the counts of the months up to it, newest first.
select
    make_date(year(event_date), month(event_date), 1) as month,
    count() as exits,
    list_reverse(list(count()) over (order by min(event_date))) as latest_counts
from retention_fact
where event_type = 'exit'
group by 1
