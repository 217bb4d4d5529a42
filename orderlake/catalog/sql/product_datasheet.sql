-- uses: online_products, list_elements
with kept as (
    select parent_key as product_key, pos,
           e ->> 'value' as value,
           string_split(e ->> 'qualifier', '.')[3] as attribute,
           string_split(e ->> 'qualifier', '/')[3] as class
    from list_elements
    where entity = 'features' and attribute is not null and class is not null
    qualify row_number() over (partition by parent_key, e ->> 'qualifier' order by pos) = 1
), last_first as (
    select product_key,
           list(value order by pos desc) filter (attribute = 'marca') as brands,
           list(value order by pos desc) filter (attribute = 'modelo') as models,
           list(value order by pos desc) filter (attribute = 'codigofabricante') as codes,
           list(value order by pos desc) filter (attribute = 'ean') as eans,
           arg_max(class, pos) as class
    from kept
    group by all
)
select product_key, sku,
       if(len(brands) > 0, brands[1], '') as brand,
       if(len(models) > 0, models[1], '') as model,
       if(len(codes) > 0, codes[1], '') as manufacturer_code,
       if(len(eans) > 0, eans[1], '') as ean,
       coalesce(string_split(class, 'Classificacao')[1], 'NA') as product_class
from online_products left join last_first using (product_key)
