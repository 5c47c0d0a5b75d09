-- uses: sources/sale_columns
SELECT source, column_name,
       count(present) AS row_count,
       count(present) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count,
       (max(length(value)) FILTER (source = 'text' OR data_type = 'VARCHAR'))::INTEGER AS max_length
FROM (SELECT unnest(['typed', 'text']) AS source, * FROM sale_columns)
LEFT JOIN (
    SELECT *, true AS present
    FROM (
        SELECT 'typed' AS source, COLUMNS(*)::VARCHAR FROM shop_typed
        UNION ALL
        SELECT 'text', * FROM shop_text
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source))))
) USING (source, column_name)
GROUP BY source, column_name
