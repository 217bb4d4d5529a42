-- uses: decoded_responses
select entity, parent_key, d from decoded_responses where is_current and d is not null
