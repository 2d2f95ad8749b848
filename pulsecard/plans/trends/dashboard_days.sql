-- The days of the dashboard's window, as one list.
SELECT list(day_date) FROM calendar WHERE day_date BETWEEN '2018-01-01' AND '2020-01-31'
