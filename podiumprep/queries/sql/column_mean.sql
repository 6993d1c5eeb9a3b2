-- uses: measured_values
WITH scoped AS (
    SELECT measure, unnest(['all', nullif(sex, 'all')]) AS scope, value FROM measured_values
)
SELECT measure, scope, count(value) AS observed_count, avg(value) AS mean_value,
       round_even(avg(value), 0) AS rounded_mean
FROM (SELECT measure, unnest(['all', 'M', 'F']) AS scope
      FROM unnest(['age', 'height', 'weight']) m(measure))
LEFT JOIN scoped USING (measure, scope)
GROUP BY measure, scope
