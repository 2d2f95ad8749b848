WITH
    planned AS (FROM raw_goals WHERE service = 'ED'),
    recent AS (FROM {scored_responses} WHERE received_date >= '2019-07-01')
SELECT 'goal_domains' AS list_name, service_line, unit, domain
FROM planned WHERE service_line = 'Emergency' AND unit = 'Emergency'
UNION BY NAME
SELECT 'goal_service_lines' AS list_name, service_line FROM planned
UNION BY NAME
SELECT 'goal_units' AS list_name, unit FROM planned
UNION BY NAME
SELECT 'response_domains' AS list_name, domain FROM recent WHERE domain IS NOT NULL
UNION BY NAME
SELECT 'response_segments' AS list_name, age_segment FROM recent
