-- uses: sources/sales
WITH RECURSIVE details AS (
    SELECT DISTINCT customer_email AS email, customer_first_name, customer_last_name,
           nullif(trim(customer_postal_code, ' '), '') AS postal_code,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS folded
    FROM sales
    WHERE trim(customer_email, ' ') != ''
), links AS (
    SELECT a.email, b.email AS other FROM details a JOIN details b USING (folded)
    UNION
    SELECT a.email, b.email
    FROM details a JOIN details b USING (customer_first_name, customer_last_name, postal_code)
), reachable AS (
    SELECT email, other FROM links
    UNION
    SELECT reachable.email, links.other FROM reachable JOIN links ON links.email = reachable.other
)
SELECT email AS customer_email, min(other) AS person_email, count(*) AS group_size
FROM reachable
GROUP BY email
