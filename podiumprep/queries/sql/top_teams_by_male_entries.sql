-- uses: etl_clean_athletes
SELECT row_number() OVER (ORDER BY count(*) DESC, team)::INT AS place, team, count(*) AS entry_count
FROM etl_clean_athletes
WHERE sex_m = 1 AND team IS NOT NULL
GROUP BY team
QUALIFY place <= 20
