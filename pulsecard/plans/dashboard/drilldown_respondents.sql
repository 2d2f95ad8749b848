SELECT DISTINCT survey_id
FROM {drilldown_rows}
WHERE month_num = 7
