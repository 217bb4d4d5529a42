select start_time::date as run_date,
       split_part(report, ' - ', 1) as job,
       count(*) as runs,
       count(*) filter (failed) as failed_runs,
       count(*) filter (not failed and r.records = 0) as empty_runs,
       sum(r.records)::bigint as records,
       avg(execution_time) as mean_seconds,
       max(execution_time) as max_seconds,
       count(*) filter (execution_time > 900) as slow_runs
from (select distinct * from load_runs) r
group by all
