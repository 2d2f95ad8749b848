SELECT DISTINCT * EXCLUDE (service_code, home_department, loaded_at)
FROM {labelled_responses}
WHERE service_code = 'ER'
