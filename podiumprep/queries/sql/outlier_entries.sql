-- uses: measured_values
WITH fences AS (
    SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM measured_values
    GROUP BY measure
)
SELECT athlete_id, athlete_name, games, sport, event_name, measure, value AS measure_value,
       if(value < low, 'low', 'high') AS side, if(value < low, low, high) AS fence
FROM measured_values JOIN fences USING (measure)
WHERE value < low OR value > high
