with texts as (
    select business_date, columns(* exclude (business_date))::varchar from loaded_lines
)
select business_date, column_name,
       count(*) as stored_rows,
       count(*) filter (cell is null) as null_rows,
       count(*) filter (cell = 'na') as na_rows,
       count(*) filter (cell = '') as blank_rows
from texts unpivot include nulls (cell for column_name in (columns(* exclude (business_date))))
group by all
