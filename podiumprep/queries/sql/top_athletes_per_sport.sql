-- uses: etl_clean_athletes
SELECT sport,
       row_number() OVER (PARTITION BY sport ORDER BY count(*) DESC, athlete_id)::INT AS place,
       athlete_id, min(athlete_name) AS athlete_name, count(*) AS medal_count
FROM etl_clean_athletes
WHERE sport IS NOT NULL AND medal <> 'None'
GROUP BY sport, athlete_id
QUALIFY place <= 20
