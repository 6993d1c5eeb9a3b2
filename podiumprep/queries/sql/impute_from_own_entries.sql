-- uses: entries
SELECT * EXCLUDE (own_age) REPLACE (
    coalesce(age, if(own_age >= 1, round_even(own_age, 0), NULL)) AS age,
    coalesce(height, round_even(avg(height) FILTER (height > 0) OVER own, 0)) AS height,
    coalesce(weight, round_even(avg(weight) FILTER (weight > 0) OVER own, 0)) AS weight)
FROM (
    SELECT *, games_year - avg(games_year - age) FILTER (age > 0) OVER (PARTITION BY athlete_id)
                  AS own_age
    FROM entries
)
WINDOW own AS (PARTITION BY athlete_id)
