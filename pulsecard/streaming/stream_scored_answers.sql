SELECT * EXCLUDE (age_segment)
FROM {scored_responses}
