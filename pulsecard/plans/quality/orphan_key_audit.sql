WITH
    checked AS (
        SELECT unnest([
            {'column_name': 'question_id', 'key': question_id::VARCHAR, 'placeholder': false,
                'listed': question_id IN (SELECT question_id FROM questions)},
            ('account_key', account_key::VARCHAR, account_key = -1,
                account_key IN (SELECT account_key FROM accounts)),
            ('patient_key', patient_key::VARCHAR, patient_key = -1,
                patient_key IN (SELECT patient_key FROM patients)),
            ('physician_key', physician_key::VARCHAR, physician_key = -1,
                physician_key IN (SELECT physician_key FROM physicians)),
            ('department_key', department_key::VARCHAR, department_key = 0,
                department_key IN (SELECT department_key FROM departments)),
            ('received_date', received_date::VARCHAR, false,
                received_date IN (SELECT day_date FROM calendar)),
            ('discharge_date', discharge_date::VARCHAR, false,
                discharge_date IN (SELECT day_date FROM calendar))
        ], recursive := true)
        FROM responses
    ),
    audited AS (
        SELECT unnest([
            'question_id', 'account_key', 'patient_key', 'physician_key', 'department_key',
            'received_date', 'discharge_date'
        ]) AS column_name
    )
SELECT
    column_name,
    count(checked.column_name) - count(key) AS null_rows,
    count(key) FILTER (listed) AS matched_rows,
    count(key) FILTER (NOT listed AND placeholder) AS placeholder_rows,
    count(key) FILTER (NOT listed AND NOT placeholder) AS orphan_rows,
    count(DISTINCT key) FILTER (NOT listed AND NOT placeholder) AS orphan_values
FROM audited
LEFT JOIN checked USING (column_name)
GROUP BY ALL
