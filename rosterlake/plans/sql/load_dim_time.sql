from dim_time
union all
select d, year(d)::int, quarter(d)::int, month(d)::int, day(d)::int, dayofweek(d)::int
from (select date '2025-01-01' + range::int as d from range(365))
anti join dim_time on date_key = d
