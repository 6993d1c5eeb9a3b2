-- uses: measured_values
SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY value NULLS LAST) AS position,
       value AS measure_value
FROM measured_values
GROUP BY measure, value
