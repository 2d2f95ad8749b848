WITH
    pieces AS (
        SELECT
            coalesce(lang, 'und') AS lang,
            regexp_extract_all(
                unnest(regexp_split_to_array({ascii_lower_text}, '[.,;:!?\x0A-\x0D]')),
                '[^\x20\x09]+'
            ) AS words
        FROM documents
    ),
    places AS (
        SELECT lang, words, size, unnest(range(1, len(words) - size + 2)) AS place
        FROM (SELECT *, unnest([1, 2, 3]) AS size FROM pieces)
    ),
    counts AS (
        SELECT lang, words[place : place + size - 1] AS gram, count(*) AS f FROM places GROUP BY ALL
    ),
    totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(gram) = 1 GROUP BY lang),
    candidates AS (SELECT lang, gram, f AS a FROM counts WHERE len(gram) > 1 AND f >= 10),
    inside AS (
        SELECT lang, unnest([gram[1:2], gram[2:3]]) AS gram, a AS longer
        FROM candidates
        WHERE len(gram) = 3
    ),
    cuts AS (
        SELECT *, unnest(range(1, len(gram))) AS k
        FROM candidates
        WHERE NOT EXISTS (
            FROM inside
            WHERE (inside.lang, inside.gram) = (candidates.lang, candidates.gram)
                AND 100 * longer >= 50 * a
        )
    ),
    weakest AS (
        SELECT
            cuts.lang, array_to_string(cuts.gram, ' ') AS phrase, a, head.f AS l, tail.f AS r,
            (1000000 * a::HUGEINT * a // (l::HUGEINT * r))::BIGINT AS score
        FROM cuts
        JOIN counts AS head ON head.lang = cuts.lang AND head.gram = cuts.gram[:k]
        JOIN counts AS tail ON tail.lang = cuts.lang AND tail.gram = cuts.gram[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.gram ORDER BY score, k) = 1
    )
SELECT
    lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
QUALIFY rank <= 2000
