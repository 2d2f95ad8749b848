-- An expression: top_box / answered, rounded half up in whole numbers.
CAST((2000 * top_box + answered) // nullif(2 * answered, 0) * 0.001 AS DECIMAL(4, 3))
