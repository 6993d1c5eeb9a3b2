-- The raw entries with NaN as null.
SELECT * REPLACE (if(isnan(age), NULL, age) AS age,
                  if(isnan(height), NULL, height) AS height,
                  if(isnan(weight), NULL, weight) AS weight)
FROM athlete_events
