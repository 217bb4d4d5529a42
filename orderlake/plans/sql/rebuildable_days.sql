-- uses: failed_batches
-- The batches of the last 15 days are the last five batches of the last 30.
select day::date as business_date
from generate_series(date '2024-06-01', date '2024-06-30', interval 1 day) days (day)
where not exists (select 1 from failed_batches where day between batch_start and batch_end)
