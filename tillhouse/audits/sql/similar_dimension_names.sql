-- Two texts are one edit apart if their common start and common end leave at most one character
-- of the longer. The built-in distance counts bytes, so it serves only to narrow the pairs down.
-- uses: sources/sales
WITH names AS (
    SELECT DISTINCT dimension, name,
           translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS folded
    FROM (SELECT store_name AS store, supplier_name AS supplier, product_name AS product FROM sales)
    UNPIVOT (name FOR dimension IN (store, supplier, product))
    WHERE trim(name, ' ') != ''
), pairs AS (
    SELECT dimension, a.name AS name_a, b.name AS name_b, a.folded AS one, b.folded AS other,
           greatest(length(one), length(other)) AS longer
    FROM names a JOIN names b USING (dimension)
    WHERE a.name < b.name AND abs(length(a.folded) - length(b.folded)) <= 1
          AND levenshtein(a.folded, b.folded) <= 4
)
SELECT dimension, name_a, name_b, (one != other)::INTEGER AS distance
FROM pairs
WHERE list_bool_or([
    left(one, kept) = left(other, kept)
        AND right(one, longer - kept - 1) = right(other, longer - kept - 1)
    FOR kept IN range(longer)
])
