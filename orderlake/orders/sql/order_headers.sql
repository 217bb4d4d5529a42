-- uses: sightings
select * exclude (fetched_at, page, response_id, pos)
from sightings
qualify row_number() over (
    partition by order_key order by fetched_at desc, page desc, response_id desc, pos desc
) = 1
