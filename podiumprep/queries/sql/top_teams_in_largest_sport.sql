-- uses: medals_in_largest_sport
SELECT row_number() OVER (ORDER BY count(*) DESC, team)::INT AS place, team, count(*) AS medal_count
FROM medals_in_largest_sport
WHERE team IS NOT NULL
GROUP BY team
QUALIFY place <= 20
