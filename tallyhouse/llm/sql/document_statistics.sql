WITH split AS (
    SELECT doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT doc_id, place, [word, lead(word) OVER in_text, lead(word, 2) OVER in_text] AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
         range(3) AS steps (step)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
