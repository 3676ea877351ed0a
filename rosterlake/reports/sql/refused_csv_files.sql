with records as (${reports/csv_records}),
faults as (
    select file_name, reason, count() as lines from records where reason is not null group by all
),
sound as (
    from records anti join faults using (file_name)
)
select
    file_name,
    first(reason order by lines desc, reason desc) as reason,
    sum(lines)::bigint as faulty_lines
from faults
group by 1
union all
select file_name, 'shared_key', count()
from (from sound qualify file_name > min(file_name) over (partition by employee_id))
group by 1
