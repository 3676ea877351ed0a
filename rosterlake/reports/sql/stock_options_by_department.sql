select Department, sum(StockOptionLevel)::bigint as total_stock_options
from staging_hr_employee
group by all
order by 2 desc nulls first, 1 nulls last
