-- The including query's "candidates", with the crossed overall labels put right.
SELECT * REPLACE (
    CASE
        WHEN domain = 'Overall Assessment' AND goal IN (0.863, 0.865, 0.880) THEN 'Overall Mean'
        WHEN domain = 'Overall Mean' AND goal IN (0.824, 0.828, 0.859) THEN 'Overall Assessment'
        ELSE domain
    END AS domain
)
FROM candidates
