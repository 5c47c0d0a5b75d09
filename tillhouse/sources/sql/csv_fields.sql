-- The records of both CSV tables as lists of fields, quotes still on; null if quoting is broken.
SELECT source, file_name, record_no,
       if(regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\n]*),)+'),
          regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1), NULL) AS fields
FROM (
    SELECT source, file_name, record_no,
           bool_or(record_no = 0 AND ends_with(written, chr(13)))
               OVER (PARTITION BY source, file_name) AS is_crlf,
           if(record_no = 0 AND starts_with(written, chr(65279)), written[2:], written) AS unmarked,
           if(is_crlf AND ends_with(unmarked, chr(13)), unmarked[:-2], unmarked) AS record_text
    FROM (SELECT 'typed', * FROM csv_typed UNION ALL SELECT 'text', * FROM csv_text)
        AS sent (source, file_name, record_no, written)
)
