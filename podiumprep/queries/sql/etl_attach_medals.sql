-- uses: etl_attach_regions etl_medal_table
SELECT e.*, gold AS team_gold_per_year, silver AS team_silver_per_year,
       bronze AS team_bronze_per_year
FROM etl_attach_regions e JOIN etl_medal_table t ON t.noc = e.noc AND t.games_year = e.games_year
