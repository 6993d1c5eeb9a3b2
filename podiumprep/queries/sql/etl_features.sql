-- uses: etl_attach_medals
SELECT *,
       team_gold_per_year + team_silver_per_year + team_bronze_per_year AS total_medals_per_year,
       weight / nullif(height * height, 0) * 10000 AS bmi
FROM etl_attach_medals
