-- Per document, the words that lie in a ten-word window of the benchmark, and the items that they come from.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM worded WHERE item_id IS NULL
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM places
), windows AS (
    SELECT item_id, unnest([words[start:start + 9] FOR start IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM worded WHERE item_id IS NOT NULL AND len(words) > 0
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(phrase))) AS place
    FROM runs JOIN windows ON word = phrase[1] AND run[:len(phrase)] = phrase
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids FROM hits GROUP BY 1
) USING (doc_id)
WHERE item_id IS NULL
