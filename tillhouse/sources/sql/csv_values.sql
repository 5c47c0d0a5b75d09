-- One row per field. An unquoted empty field is null.
-- uses: sources/csv_fields
SELECT * EXCLUDE (field),
       if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, '')) AS value
FROM (
    SELECT source, file_name, record_no, len(fields) AS field_count,
           generate_subscripts(fields, 1) AS position, unnest(fields) AS field
    FROM csv_fields
)
