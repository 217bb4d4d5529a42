select max(start_time) as start_time,
       date_sub('second', max(start_time), timestamp '2024-07-01 18:00:00') as age_seconds,
       age_seconds > 900 as blocked
from load_runs
where contains(report, 'Realtime')
having count(*) > 0
