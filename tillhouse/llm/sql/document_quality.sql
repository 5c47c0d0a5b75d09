-- uses: llm/document_words
WITH numbered AS (
    SELECT md5(text) AS digest, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT text, words FROM document_words)
), phrases AS (
    SELECT digest, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM numbered
    WINDOW w AS (PARTITION BY digest ORDER BY place)
), repeated AS (
    SELECT digest, place FROM phrases
    WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY digest, phrase) > 1
), covered AS (
    SELECT digest, count(DISTINCT place + step) AS n_covered
    FROM repeated, (VALUES (0), (1), (2)) steps (step)
    GROUP BY digest
), with_lines AS (
    SELECT *, [x FOR x IN string_split(text, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM with_lines LEFT JOIN covered ON digest = md5(text)
