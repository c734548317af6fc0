SELECT
    document.id AS doc_id, item.id AS item_id,
    count(*) AS shared, item.size AS item_shingles, count(*) / item.size AS containment
FROM shingles AS document JOIN shingles AS item USING (shingle)
WHERE document.kind = 'document' AND item.kind = 'item'
GROUP BY document.id, item.id, item.size
HAVING containment >= 0.5
