-- uses: measured_values group_fill_values profiles
WITH errors AS (
    SELECT measure, v.sex, sport, fill_value - if(measure = 'height', p.height, p.weight) AS error
    FROM measured_values v
    JOIN group_fill_values USING (measure, sex, sport)
    JOIN profiles p USING (athlete_id)
    WHERE value IS NULL
)
SELECT measure, sex, sport, count(*) AS compared_count, avg(error) AS mean_error,
       avg(abs(error)) AS mean_abs_error
FROM errors
WHERE error IS NOT NULL
GROUP BY ALL
