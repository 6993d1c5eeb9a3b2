-- uses: etl_clean_medal_codes
SELECT country_code AS noc, games_year, 'Summer' AS season, gold, silver, bronze
FROM etl_clean_medal_codes
UNION ALL
SELECT country_code, games_year, 'Winter', gold, silver, bronze FROM winter_medals
