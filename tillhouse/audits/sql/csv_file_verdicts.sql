-- uses: sources/csv_fields, sources/csv_values, audits/csv_typed_faults
SELECT source, file_name, count(*) FILTER (record_no > 0) AS record_count,
       CASE
           WHEN source = 'typed' THEN any_value(first_fault)
           WHEN bool_or(fields IS NULL) THEN 'broken quoting'
           WHEN coalesce(any_value(header), ['']) = [''] THEN 'no header'
           WHEN list_unique(any_value(header)) < len(any_value(header)) THEN 'repeated header name'
           WHEN count(DISTINCT len(fields)) > 1 THEN 'field count differs from the header'
       END AS refusal
FROM csv_fields
LEFT JOIN (
    SELECT source, file_name, list(coalesce(value, '')) AS header
    FROM csv_values WHERE record_no = 0 GROUP BY ALL
) USING (source, file_name)
LEFT JOIN (
    SELECT file_name,
           first(concat_ws(' ', 'record', record_no || ':', fault, column_name)
                 ORDER BY record_no, position) AS first_fault
    FROM csv_typed_faults LEFT JOIN sale_columns USING (column_name) GROUP BY ALL
) USING (file_name)
GROUP BY source, file_name
