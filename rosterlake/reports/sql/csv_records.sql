-- Every line after a header, with its `cells` as text and its first fault in `reason`.
with tokenized as (
    select
        *,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) as tokens,
        -- The positions of the text fields, with their declared lengths.
        map {2: 10, 3: 50, 5: 50, 8: 50, 12: 10, 16: 100, 18: 50, 22: 10, 23: 10} as limits
    from hr_csv_lines
    where line_no <> 1
),
unquoted as (
    select *, [if(t like '"%', replace(t[2:-2], '""', '"'), nullif(t, '')) for t in tokens] as cells
    from tokenized
),
judged as (
    select
        *,
        try_cast(cells[10] as bigint) as employee_id,
        case
            when array_to_string(tokens, ',') <> line_text then 'quote'
            when len(cells) <> 35 then 'field_count'
            when list_bool_or([
                not regexp_full_match(cell, ' *[+-]?[0-9]+ *')
                    or if(i = 10, try_cast(cell as bigint), try_cast(cell as int)) is null
                for cell, i in cells if cell is not null and limits[i] is null
            ]) then 'integer'
            when list_bool_or([length(rtrim(cell, ' ')) > limits[i] for cell, i in cells])
                then 'length'
            when cells[10] is null then 'null_key'
        end as fault
    from unquoted
)
select
    file_name,
    line_no,
    line_text,
    cells,
    employee_id,
    case
        when fault is not null then fault
        when line_no > min(line_no) over (partition by file_name, employee_id, fault)
            then 'repeated_key'
    end as reason
from judged
