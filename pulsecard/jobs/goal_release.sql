WITH candidates AS (FROM {load_goals})
SELECT
    service_code, fiscal_year, service_line, CAST(NULL AS VARCHAR) AS unit,
    department_id, department_name, age_segment, domain, goal, loaded_at
FROM {corrected_candidates}
