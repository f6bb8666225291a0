"""DuckDB reference queries over the same tables, for the corpus reports expressible in SQL."""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(folded) AS text_sha256
FROM (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS folded
    FROM documents
)
WINDOW copies AS (PARTITION BY folded)
"""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS length FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT *, length = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
        AS is_repeat
    FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
        AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

_WORDS = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAPS = f"""
WITH texts AS (SELECT doc_id, coalesce({_WORDS}, []) AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item, size, array_to_string(words[at_ : at_ + size - 1], ' ') AS run
    FROM items, unnest(range(1, len(words) - size + 2)) places(at_) WHERE size > 0
), runs AS (
    SELECT doc_id, size, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda at_: {{'at_': at_, 'run': array_to_string(words[at_ : at_ + size - 1], ' ')}}
    ), recursive := true)
    FROM texts, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM runs JOIN windows USING (size, run), unnest(range(at_, at_ + size)) covered(place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
