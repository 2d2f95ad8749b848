-- The counts of each fiscal year, age segment and domain that has answers.
SELECT
    fiscal_year, age_segment, domain,
    count(*) AS answer_rows,
    count(DISTINCT survey_id) AS respondents,
    sum(top_box)::BIGINT AS top_box,
    sum(answered)::BIGINT AS answered
FROM {segmented_answers}
WHERE domain IS NOT NULL AND age_segment IS NOT NULL
GROUP BY ALL
