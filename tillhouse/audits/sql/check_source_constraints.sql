-- uses: sources/sale_columns
WITH cells AS (
    FROM (
        SELECT 'typed' AS source, COLUMNS(*)::VARCHAR FROM shop_typed
        UNION ALL SELECT 'text', * FROM shop_text
        UNION ALL SELECT 'feed', * EXCLUDE (message_id, sent_at) FROM shop_feed
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source))))
), checked AS (
    SELECT source, column_name, value,
           CASE
               WHEN source = 'typed' OR data_type = 'VARCHAR' OR value IS NULL THEN false
               WHEN data_type = 'DATE' THEN
                   NOT regexp_full_match(value, ' *\d\d?/\d\d?/\d{4} *')
                   OR coalesce(year(try_strptime(trim(value), '%m/%d/%Y')), 0) = 0
               ELSE NOT regexp_full_match(value, ' *[+-]?\d+(\.\d+)? *')
           END AS is_malformed,
           CASE data_type
               WHEN 'BIGINT' THEN try(trim(value)::DECIMAL(38, 0)::BIGINT) IS NULL
               WHEN 'INTEGER' THEN try(trim(value)::DECIMAL(38, 0)::INTEGER) IS NULL
               WHEN 'DECIMAL(18,2)' THEN try(trim(value)::DECIMAL(38, 2)::DECIMAL(18, 2)) IS NULL
               WHEN 'DECIMAL(10,2)' THEN try(trim(value)::DECIMAL(38, 2)::DECIMAL(10, 2)) IS NULL
           END AS is_unreadable
    FROM cells JOIN sale_columns USING (column_name)
    WHERE NOT is_optional
)
SELECT source, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(*) FILTER (is_malformed) AS malformed_count,
       count(value) FILTER (is_unreadable AND NOT is_malformed) AS overflow_count,
       null_count + malformed_count + overflow_count = 0 AS ok
FROM checked
GROUP BY source, column_name
