select table_name, column_name, 'not_null' as rule, violations
from (${reports/null_violations})
union all
select table_name, column_name, 'length' as rule, violations
from (${reports/length_violations})
union all
select table_name, column_name, 'range' as rule, violations
from (${reports/score_range_violations})
union all
select table_name, column_name, 'primary_key' as rule, violations
from (${reports/primary_key_violations})
union all
select table_name, column_name, 'foreign_key' as rule, violations
from (${reports/foreign_key_violations})
