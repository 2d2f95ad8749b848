SELECT
    survey_id,
    max(received_date) AS received_date,
    max(home_department) AS department_key,
    max(physician_key) AS physician_key,
    max(rating) FILTER (question_id = 323) AS q323,
    max(rating) FILTER (question_id = 324) AS q324,
    max(rating) FILTER (question_id = 327) AS q327,
    max(rating) FILTER (question_id = 328) AS q328,
    max(rating) FILTER (question_id = 329) AS q329,
    max(rating) FILTER (question_id = 330) AS q330,
    max(rating) FILTER (question_id = 332) AS q332,
    max(rating) FILTER (question_id = 378) AS q378,
    max(rating) FILTER (question_id = 379) AS q379,
    max(rating) FILTER (question_id = 380) AS q380,
    max(rating) FILTER (question_id = 382) AS q382,
    max(rating) FILTER (question_id = 383) AS q383,
    max(rating) FILTER (question_id = 384) AS q384,
    max(rating) FILTER (question_id = 385) AS q385,
    max(rating) FILTER (question_id = 388) AS q388,
    max(rating) FILTER (question_id = 389) AS q389,
    max(rating) FILTER (question_id = 396) AS q396,
    max(rating) FILTER (question_id = 397) AS q397,
    max(rating) FILTER (question_id = 398) AS q398,
    max(rating) FILTER (question_id = 399) AS q399,
    max(rating) FILTER (question_id = 400) AS q400,
    max(rating) FILTER (question_id = 401) AS q401,
    max(rating) FILTER (question_id = 429) AS q429,
    max(rating) FILTER (question_id = 431) AS q431,
    max(rating) FILTER (question_id = 433) AS q433,
    max(rating) FILTER (question_id = 434) AS q434,
    max(rating) FILTER (question_id = 435) AS q435,
    max(rating) FILTER (question_id = 436) AS q436,
    max(rating) FILTER (question_id = 437) AS q437,
    max(rating) FILTER (question_id = 440) AS q440,
    max(rating) FILTER (question_id = 441) AS q441,
    max(rating) FILTER (question_id = 442) AS q442,
    max(rating) FILTER (question_id = 446) AS q446,
    max(rating) FILTER (question_id = 449) AS q449,
    max(rating) FILTER (question_id = 450) AS q450,
    max(rating) FILTER (question_id = 1212) AS q1212,
    max(rating) FILTER (question_id = 1213) AS q1213,
    max(rating) FILTER (question_id = 1214) AS q1214
FROM {numbered_responses}
WHERE service_code = 'ER'
GROUP BY survey_id
