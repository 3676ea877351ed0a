select 'performance_fact' as table_name, 'performance_score' as column_name, count() as violations
from performance_fact
where performance_score not in (1, 2, 3, 4, 5)
