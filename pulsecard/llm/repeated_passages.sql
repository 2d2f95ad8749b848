WITH
    texts AS (
        SELECT
            row_number() OVER () AS row, doc_id,
            regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    words AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT row, place, string_agg(word, ' ') OVER ahead AS passage
        FROM words
        WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
        QUALIFY count(*) OVER ahead = 35
    ),
    repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
    covered AS (SELECT DISTINCT row, unnest(range(place, place + 35)) AS place FROM repeated),
    kept AS (
        SELECT row, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
        FROM words ANTI JOIN covered USING (row, place)
        GROUP BY row
    )
SELECT
    doc_id,
    len(words) AS n_words,
    n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row)
