WITH contexts AS (
    SELECT id, place, word AS c, lag(word) OVER w AS b, lag(word, 2) OVER w AS a
    FROM words WHERE kind = 'document'
    WINDOW w AS (PARTITION BY id ORDER BY place)
),
-- How often the word, and the bigram and trigram that end with it, occur in other documents.
counts AS (
    SELECT
        id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY id) AS total,
        count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY c, id) AS one,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY b, c, id) AS two,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY a, b, c, id) AS three
    FROM contexts
),
scores AS (
    SELECT
        id, one, [one, two, three][least(place, 3)] AS in_full_context,
        CASE
            WHEN three > 0 THEN three / lag(two) OVER w
            WHEN two > 0 THEN two / lag(one) OVER w * 0.4e0 ** (least(place, 3) - 2)
            ELSE greatest(one, 0.4e0) / greatest(total, 1) * 0.4e0 ** (least(place, 3) - 1)
        END AS score
    FROM counts
    WINDOW w AS (PARTITION BY id ORDER BY place)
)
SELECT
    doc_id,
    count(score) AS n_words,
    coalesce(sum(log10(score)), 0) AS log10_score,
    count(*) FILTER (in_full_context = 0) AS n_backoffs,
    count(*) FILTER (one = 0) AS n_unseen,
    10 ** -avg(log10(score)) AS perplexity
FROM documents LEFT JOIN scores ON id = doc_id
GROUP BY doc_id
