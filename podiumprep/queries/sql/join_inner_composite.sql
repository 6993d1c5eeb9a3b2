-- uses: entries
SELECT e.*, gold, silver, bronze
FROM entries e JOIN winter_medals t
  ON t.country_code IS NOT DISTINCT FROM e.noc AND t.games_year IS NOT DISTINCT FROM e.games_year
