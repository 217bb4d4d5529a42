with texts as (
    select true as is_document, doc_id as id, text from documents
    union all
    select false, item_id, text from benchmark
), terms as (
    select is_document, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) as term
    from texts
), counts as (
    select is_document, id, term, count(*) as uses from terms group by all
), corpus as (
    select count(distinct id) as documents, sum(uses)::bigint as terms from counts where is_document
), norms as (
    select id, 75 + 25 * sum(uses)::bigint * documents // terms as norm
    from counts, corpus
    where is_document
    group by id, documents, terms
), weights as (
    select term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::bigint as weight
    from counts, corpus
    where is_document
    group by term, documents
), scores as (
    select q.id as item_id, d.id as doc_id,
        sum(q.uses * weight * (1000000000 * d.uses // (1000 * d.uses + 12 * norm)))::bigint as score
    from counts q
    join counts d on q.term = d.term
    join weights w on w.term = d.term
    join norms n on n.id = d.id
    where d.is_document and not q.is_document
    group by all
)
select item_id, (row_number() over (partition by item_id order by score desc, doc_id))::int as rank, doc_id, score
from scores
where score > 0
qualify rank <= 20
