-- uses: etl_attach_regions recover_codes_by_participation
WITH both_seasons AS (
    SELECT CASE WHEN s.country_code IS NULL THEN best_code
                ELSE coalesce(nullif(s.country_code, 'None'), o.country_code, 'None') END AS noc,
           games_year, 'Summer' AS season, gold, silver, bronze
    FROM summer_medals s
    LEFT JOIN recover_codes_by_participation USING (games_year, country_name)
    LEFT JOIN code_overrides o USING (country_name)
    UNION ALL
    SELECT country_code, games_year, 'Winter', gold, silver, bronze FROM winter_medals
), tallies AS (
    SELECT * FROM both_seasons
    QUALIFY row_number() OVER (PARTITION BY noc, games_year, season
                               ORDER BY gold DESC, silver DESC, bronze DESC) = 1
)
SELECT e.*, gold AS team_gold_per_year, silver AS team_silver_per_year,
       bronze AS team_bronze_per_year, gold + silver + bronze AS total_medals_per_year,
       weight / nullif(height * height, 0) * 10000 AS bmi
FROM etl_attach_regions e JOIN tallies USING (noc, games_year, season)
