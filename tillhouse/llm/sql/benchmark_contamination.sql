-- Every window of every document, compared with every benchmark window.
WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT 'document' AS side, doc_id AS id, text FROM documents
        UNION ALL
        SELECT 'item', item_id, text FROM benchmark
    )
),
item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size, unnest(list_transform(
        range(1, len(words) - least(len(words), 13) + 2), lambda place: array_to_string(words[place:place + 12], ' ')
    )) AS phrase
    FROM texts
    WHERE side = 'item' AND len(words) > 0
),
document_windows AS (
    SELECT id AS doc_id, size, unnest(range(1, len(words) - size + 2)) AS first_word, unnest(list_transform(
        range(1, len(words) - size + 2), lambda place: array_to_string(words[place:place + size - 1], ' ')
    )) AS phrase
    FROM (SELECT id, words, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size FROM texts WHERE side = 'document')
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(first_word, first_word + size)) AS word
        FROM document_windows JOIN item_windows USING (size, phrase)
    )
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id
WHERE side = 'document'
