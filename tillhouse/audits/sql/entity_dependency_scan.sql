-- uses: sources/sales
WITH cells AS MATERIALIZED (
    FROM (SELECT row_number() OVER () AS sale, COLUMNS(* EXCLUDE (source))::VARCHAR FROM sales)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (sale))))
), frequencies AS (
    SELECT candidate.column_name AS key_column, candidate.value AS key_value,
           other.column_name, other.value, count(*) AS frequency
    FROM cells candidate JOIN cells other USING (sale)
    WHERE candidate.column_name != other.column_name
          AND candidate.column_name IN (
              'customer_email', 'seller_email', 'product_name', 'store_name', 'supplier_name', 'id'
          )
    GROUP BY ALL
)
SELECT key_column, column_name, count(*) AS key_count,
       count(*) FILTER (distinct_values > 1) AS conflicting_keys,
       sum(deviating)::BIGINT AS deviating_rows
FROM (
    SELECT key_column, key_value, column_name,
           count(*) AS distinct_values, sum(frequency) - max(frequency) AS deviating
    FROM frequencies GROUP BY ALL
)
GROUP BY ALL
