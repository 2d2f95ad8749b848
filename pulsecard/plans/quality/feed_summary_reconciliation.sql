WITH sides AS (
    SELECT true AS in_feed, * FROM {scored_responses}
    UNION ALL BY NAME
    SELECT false AS in_feed, * FROM {scored_responses_by_department}
)
SELECT
    CAST(date_trunc('month', received_date) AS DATE) AS received_month,
    domain,
    count(*) FILTER (in_feed AND top_box = 1) AS feed_top_box,
    count(*) FILTER (in_feed AND answered = 1) AS feed_answered,
    count(DISTINCT survey_id) FILTER (in_feed) AS feed_respondents,
    count(*) FILTER (NOT in_feed AND top_box = 1) AS summary_top_box,
    count(*) FILTER (NOT in_feed AND answered = 1) AS summary_answered,
    count(DISTINCT survey_id) FILTER (NOT in_feed) AS summary_respondents,
    feed_top_box = summary_top_box
        AND feed_answered = summary_answered
        AND feed_respondents = summary_respondents AS agrees
FROM sides
WHERE domain IS NOT NULL AND received_date BETWEEN '2018-07-01' AND '2020-01-05'
GROUP BY received_month, domain
