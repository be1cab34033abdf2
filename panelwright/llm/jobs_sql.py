"""The corpus jobs that plain SQL can state, for DuckDB. The tests compare the two."""

REPEATED_WORDS = r"""
with split as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
), windows as (
    select doc_id, unnest(range(1, len(words) - 11)) as start,
        unnest([array_to_string(words[i:i + 12], ' ') for i in range(1, len(words) - 11)])
            as passage
    from split
), later as (
    select doc_id, start from windows qualify doc_id > min(doc_id) over (partition by passage)
), removed as (
    select distinct doc_id, unnest(range(start, start + 13)) as place from later
), kept as (
    select doc_id, count(*) as n_kept, string_agg(word, ' ' order by place) as text
    from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split)
    anti join removed using (doc_id, place)
    group by doc_id
)
select doc_id, len(words) as n_words, len(words) - coalesce(n_kept, 0) as n_removed,
    sha256(coalesce(text, '')) as kept_sha256
from split left join kept using (doc_id)
"""

_NORMALISED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION = f"""
with items as (
    select item_id, {_NORMALISED_WORDS} as words, least(len(words), 10) as n from benchmark
), known as (
    select item_id, n,
        unnest([array_to_string(words[i:i + n - 1], ' ') for i in range(1, len(words) - n + 2)])
            as passage
    from items
    where n > 0
), split as (
    select doc_id, {_NORMALISED_WORDS} as words from documents
), windows as (
    select doc_id, unnest(range(1, len(words) - n + 2)) as start,
        unnest([array_to_string(words[i:i + n - 1], ' ') for i in range(1, len(words) - n + 2)])
            as passage
    from split, (select distinct n from known)
), hits as (
    select doc_id, count(distinct place) as n_hit, count(distinct item) as n_items,
        string_agg(distinct item, ',' order by item) as items
    from (
        select doc_id, item_id::varchar as item, unnest(range(start, start + n)) as place
        from windows join known using (passage)
    )
    group by doc_id
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(items, '')) as items_sha256, hits.doc_id is not null as contaminated
from split left join hits using (doc_id)
"""
