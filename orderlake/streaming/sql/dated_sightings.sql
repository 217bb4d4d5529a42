-- uses: sightings
-- "arrival" is the order of the sightings when all pages come in one micro-batch.
select *,
       (fetched_at - interval 3 hours)::date = business_date as same_day,
       row_number() over (order by fetched_at, page, response_id, pos) as arrival
from sightings
where business_date is not null
