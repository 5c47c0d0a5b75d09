-- One row for each faulty column of each feed message.
-- uses: sources/sale_columns
SELECT * FROM (
    SELECT message_id, position, column_name,
           CASE
               WHEN value IS NULL THEN if(is_optional, NULL, 'null')
               WHEN data_type = 'VARCHAR' THEN NULL
               WHEN data_type = 'DATE' THEN
                   if(regexp_full_match(value, ' *\d\d?/\d\d?/\d{4} *')
                      AND year(try_strptime(trim(value), '%m/%d/%Y')) > 0, NULL, 'malformed')
               WHEN NOT regexp_full_match(value, ' *[+-]?\d+(\.\d+)? *') THEN 'malformed'
               WHEN CASE data_type
                   WHEN 'BIGINT' THEN try(trim(value)::DECIMAL(38, 0)::BIGINT) IS NULL
                   WHEN 'INTEGER' THEN try(trim(value)::DECIMAL(38, 0)::INTEGER) IS NULL
                   WHEN 'DECIMAL(18,2)'
                       THEN try(trim(value)::DECIMAL(38, 2)::DECIMAL(18, 2)) IS NULL
                   ELSE try(trim(value)::DECIMAL(38, 2)::DECIMAL(10, 2)) IS NULL
               END THEN 'overflow'
           END AS fault
    FROM (SELECT DISTINCT * EXCLUDE (sent_at) FROM shop_feed)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (message_id))))
    JOIN sale_columns USING (column_name)
)
WHERE fault IS NOT NULL
