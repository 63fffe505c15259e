WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, is_item, doc_id, item_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id, coalesce(text, '') AS text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, CAST(item_id AS VARCHAR) AS item_id, text FROM benchmark
    )
), words AS (
    SELECT serial, is_item, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), windows AS MATERIALIZED (
    SELECT *, list(word) OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), grams AS (
    SELECT DISTINCT item_id, phrase AS gram
    FROM windows
    WHERE is_item AND (place = 1 OR len(phrase) = 10)
), sized AS (
    SELECT serial, place, phrase, unnest((SELECT list(DISTINCT len(gram)) FROM grams)) AS size
    FROM windows
    WHERE NOT is_item
), hits AS (
    SELECT serial, item_id, unnest(range(place, place + len(gram))) AS hit
    FROM sized JOIN grams ON phrase[1:size] = gram
), found AS (
    SELECT serial, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.serial IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (serial)
WHERE NOT is_item
