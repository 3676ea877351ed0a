select file_name, line_no, reason, line_text
from (${reports/csv_records})
where reason is not null
