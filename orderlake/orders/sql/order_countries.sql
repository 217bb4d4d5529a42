-- uses: present_entities
select a.parent_key as order_key,
       a.d ->> 'id' as address_id,
       a.d ->> 'streetname' as street,
       a.d ->> 'streetnumber' as street_number,
       a.d ->> 'complement' as complement,
       a.d ->> 'postalcode' as postal_code,
       a.d ->> 'town' as town,
       r.d ->> 'integrationKey' as region_key,
       r.d ->> 'isocode' as region_iso,
       r.d ->> 'name' as region_name,
       c.d ->> 'isocode' as country_iso,
       c.d ->> 'name' as country_name
from present_entities a
left join present_entities r on r.entity = 'region' and r.parent_key = (a.d ->> 'id')
left join present_entities c on c.entity = 'country' and c.parent_key = (r.d ->> 'integrationKey')
where a.entity = 'deliveryAddress'
