WITH
    texts AS (
        SELECT
            coalesce(lang, '') AS lang,
            coalesce(source, '') AS source,
            regexp_extract_all({ascii_lower_text}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
        FROM documents
    ),
    vocabulary AS (
        SELECT lang, term
        FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM texts)
        GROUP BY ALL
        HAVING count(*) >= 30
    ),
    sources AS (SELECT DISTINCT lang, source FROM texts),
    used AS (
        SELECT lang, source, term, count(*) AS uses
        FROM (SELECT lang, source, unnest(terms) AS term FROM texts)
        GROUP BY ALL
    ),
    counts AS (
        SELECT lang, source, term, coalesce(uses, 0)::HUGEINT AS uses
        FROM sources JOIN vocabulary USING (lang) LEFT JOIN used USING (lang, source, term)
    ),
    shares AS (
        SELECT *, 1 + 1000000000 * (uses + 5) // sum(uses + 5) OVER (PARTITION BY lang, source) AS p
        FROM counts
    ),
    usual AS (
        SELECT
            lang, term, 1 + 1000000000 * (uses + 5) // sum(uses + 5) OVER (PARTITION BY lang) AS q
        FROM (SELECT lang, term, sum(uses) AS uses FROM counts GROUP BY ALL)
    ),
    distances AS (
        SELECT lang, own.source, other.source AS item, sum(abs(own.p - other.p)) AS distance
        FROM shares AS own JOIN shares AS other USING (lang, term)
        GROUP BY ALL
    ),
    items AS (
        SELECT lang, source, 'pair' AS part, item, coalesce(distance, 0)::BIGINT AS value
        FROM sources
        JOIN (SELECT lang, source AS item FROM sources) USING (lang)
        LEFT JOIN distances USING (lang, source, item)
        WHERE source <> item
        UNION ALL
        SELECT lang, source, 'term', term, (p - q)::BIGINT
        FROM shares JOIN usual USING (lang, term)
        WHERE uses > 0 AND p > q
    )
SELECT
    *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
