WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), blocks AS MATERIALIZED (
    -- Slicing a long value is slow, so texts are first cut into overlapping blocks.
    SELECT doc, skipped, bytes[skipped + 1:skipped + 1000 + 399] AS block
    FROM (SELECT doc, bytes, unnest(range(0, octet_length(bytes), 1000)) AS skipped FROM docs)
), places AS (
    SELECT *, unnest(generate_series(1, least(octet_length(block), 1000))) AS step FROM blocks
), windows AS (
    SELECT doc, skipped + step AS place, hex(block[step:step]) AS digits,
        md5_number(block[step:step + 399]) AS content,
        step + 399 <= octet_length(block) AS is_whole
    FROM places
), judged AS (
    SELECT *, is_whole AND count(*) OVER (PARTITION BY content) > 1 AS is_repeat FROM windows
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc ORDER BY place ROWS 399 PRECEDING) AS goes
    FROM judged
), runs AS (
    SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc ORDER BY place) AS opens
    FROM marked
)
SELECT * EXCLUDE (kept), sha256(kept) AS kept_sha256, kept FROM (
    SELECT doc_id, count(place) AS n_bytes,
        count(*) FILTER (goes) AS n_removed, count(*) FILTER (opens) AS n_spans,
        unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT goes), '')) AS kept
    FROM docs LEFT JOIN runs USING (doc)
    GROUP BY doc, doc_id
)
