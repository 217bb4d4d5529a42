with runs as (
    select *, split_part(report, ' - ', 1) as job, ends_with(report, ' stopped') as stopped from load_runs
), jobs as (
    select *, max(start_time) filter (not failed) over (partition by job) as last_success
    from runs
    qualify row_number() over (
        partition by job order by start_time desc, failed desc, stopped desc, error_message desc nulls last
    ) = 1
)
select job, start_time as last_start, failed as failing, error_message, last_success,
       case when starts_with(job, 'Order stream') then failed or (overdue and not stopped)
            when job = 'Order extract Today' then failed and overdue
            else contains(job, 'Realtime') and overdue
       end as stale
from (select *, coalesce(last_success <= timestamp '2024-07-01 17:44:59', true) as overdue from jobs)
