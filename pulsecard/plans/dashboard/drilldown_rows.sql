SELECT *
FROM {scored_responses_by_department}
WHERE fiscal_year = 2020
    AND survey_department_name = 'MAIN EMERGENCY DEPT'
    AND age_segment = 'Adult'
    AND domain = 'Arrival'
