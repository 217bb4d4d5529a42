select lag(start_time) over (order by start_time) as gap_start,
       start_time as gap_end,
       date_sub('second', gap_start, gap_end) as gap_seconds
from (select distinct start_time from load_runs where contains(report, 'Realtime'))
qualify gap_seconds > 900
