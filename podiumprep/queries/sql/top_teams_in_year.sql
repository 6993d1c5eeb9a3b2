-- uses: etl_features
SELECT row_number() OVER (ORDER BY count(total_medals_per_year) DESC, team)::INT AS place, team,
       count(total_medals_per_year) AS entry_count
FROM etl_features
WHERE games_year = 2016 AND team IS NOT NULL
GROUP BY team
QUALIFY place <= 20
