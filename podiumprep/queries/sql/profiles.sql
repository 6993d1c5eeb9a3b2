-- The athlete register with NaN as null.
SELECT * REPLACE (if(isnan(height), NULL, height) AS height,
                  if(isnan(weight), NULL, weight) AS weight)
FROM athlete_profiles
