-- uses: status_readings
select * from status_readings
qualify row_number() over (partition by order_key order by fetched_at desc, response_id desc) = 1
