-- uses: etl_features
SELECT games_year,
       row_number() OVER (PARTITION BY games_year ORDER BY sum(total) DESC, team)::INT AS place,
       team, sum(total)::BIGINT AS medal_total
FROM (SELECT DISTINCT noc, games_year, team, total_medals_per_year AS total FROM etl_features)
WHERE team IS NOT NULL AND total IS NOT NULL
GROUP BY games_year, team
QUALIFY place <= 20
