-- Every run of document words is looked up among the windows of its length.
WITH words AS (
    SELECT kind, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
),
windows AS (
    SELECT DISTINCT id AS item_id, words[start : start + 9] AS run
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start
          FROM words WHERE kind = 'item' AND len(words) > 0)
),
runs AS (
    SELECT id AS doc_id, width, unnest(generate_series(1, len(words))) AS start,
           unnest(list_transform(words, lambda word, place: words[place : place + width - 1])) AS run
    FROM words, (SELECT DISTINCT len(run) AS width FROM windows)
    WHERE kind = 'document'
),
hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT CAST(item_id AS VARCHAR))), ',') AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + len(run))) AS position
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.doc_id IS NOT NULL AS contaminated
FROM words LEFT JOIN hits ON hits.doc_id = id
WHERE kind = 'document'
