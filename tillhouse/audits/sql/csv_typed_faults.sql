-- uses: sources/sale_columns, sources/csv_fields, sources/csv_values
SELECT file_name, record_no, NULL AS column_name, 'layout' AS fault
FROM csv_fields
WHERE source = 'typed' AND record_no > 0 AND len(fields) IS DISTINCT FROM 50
UNION ALL
SELECT file_name, record_no, column_name, if(value IS NULL, 'null', 'malformed')
FROM csv_values JOIN sale_columns USING (position)
WHERE source = 'typed' AND record_no > 0 AND field_count = 50
      AND CASE
          WHEN value IS NULL THEN NOT is_optional
          WHEN data_type = 'VARCHAR' THEN false
          WHEN data_type = 'DATE' THEN
              NOT regexp_full_match(value, ' *\d\d?/\d\d?/\d{4} *')
              OR coalesce(year(try_strptime(trim(value), '%m/%d/%Y')), 0) = 0
          WHEN NOT regexp_full_match(value, ' *[+-]?\d+(\.\d+)? *') THEN true
          WHEN data_type LIKE '%INT%' AND value LIKE '%.%' THEN true
          ELSE CASE data_type
                   WHEN 'BIGINT' THEN try(trim(value)::DECIMAL(38, 0)::BIGINT) IS NULL
                   WHEN 'INTEGER' THEN try(trim(value)::DECIMAL(38, 0)::INTEGER) IS NULL
                   WHEN 'DECIMAL(18,2)'
                       THEN try(trim(value)::DECIMAL(38, 2)::DECIMAL(18, 2)) IS NULL
                   ELSE try(trim(value)::DECIMAL(38, 2)::DECIMAL(10, 2)) IS NULL
               END
      END
