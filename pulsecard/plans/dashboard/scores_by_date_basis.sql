WITH
    days AS (SELECT day_date FROM calendar WHERE day_date BETWEEN '2018-01-01' AND '2020-01-31'),
    on_both_axes AS (
        SELECT
            *,
            unnest(['received', 'discharged']) AS date_basis,
            unnest([received_date, discharge_date]) AS basis_day
        FROM {segmented_answers}
        WHERE domain IS NOT NULL AND received_date IN (FROM days)
    ),
    counts AS (
        SELECT
            date_basis,
            CAST(date_trunc('month', basis_day) AS DATE) AS month_start,
            age_segment, domain,
            count(DISTINCT survey_id) AS respondents,
            sum(top_box)::BIGINT AS top_box,
            sum(answered)::BIGINT AS answered
        FROM on_both_axes
        WHERE basis_day IN (FROM days)
        GROUP BY ALL
    )
SELECT *, {score} AS score FROM counts
