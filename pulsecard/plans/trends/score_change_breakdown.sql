WITH
    answers AS (FROM {domain_answers} WHERE answered = 1 AND fiscal_year IN (2019, 2020)),
    levels AS (
        SELECT
            domain, department_key, grouping(department_key) = 1 AS is_total,
            count(*) FILTER (fiscal_year = 2019) AS n0,
            count(*) FILTER (fiscal_year = 2020) AS n1,
            coalesce(avg(top_box) FILTER (fiscal_year = 2019), avg(top_box)) AS p0,
            coalesce(avg(top_box) FILTER (fiscal_year = 2020), avg(top_box)) AS p1
        FROM answers
        GROUP BY domain, ROLLUP (department_key)
    )
SELECT
    domain, part.department_key, part.n0 AS prior_answered, part.n1 AS current_answered,
    (part.n0 / whole.n0 + part.n1 / whole.n1) / 2 * (part.p1 - part.p0) AS score_effect,
    (part.n1 / whole.n1 - part.n0 / whole.n0) * (part.p0 + part.p1 - whole.p0 - whole.p1) / 2
        AS mix_effect
FROM levels AS part
JOIN levels AS whole USING (domain)
WHERE whole.is_total AND NOT part.is_total AND whole.n0 > 0 AND whole.n1 > 0
