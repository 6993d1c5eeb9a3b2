-- uses: medals_in_largest_sport
SELECT row_number() OVER (ORDER BY count(*) DESC, athlete_name)::INT AS place, athlete_name,
       count(*) AS medal_count
FROM medals_in_largest_sport
WHERE athlete_name IS NOT NULL
GROUP BY athlete_name
QUALIFY place <= 20
