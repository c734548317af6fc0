-- The words and five-word shingles of documents and benchmark items, in DuckDB's dialect.
WITH texts AS (
    SELECT
        kind, id, coalesce(text, '') AS text,
        regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (
        SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION ALL
        SELECT 'item', item_id, text FROM benchmark
    )
),
words AS (
    SELECT kind, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY kind, id) AS size
    FROM (
        SELECT kind, id, string_agg(word, ' ') OVER last_five AS shingle FROM words
        WINDOW last_five AS (PARTITION BY kind, id ORDER BY place ROWS 4 PRECEDING)
        QUALIFY place >= least(5, count(*) OVER (PARTITION BY kind, id))
        UNION
        SELECT kind, id, text FROM texts WHERE kind = 'document' AND len(words) = 0
    )
)
