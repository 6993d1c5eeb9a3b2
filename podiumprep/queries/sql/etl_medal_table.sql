-- uses: season_tallies
SELECT noc, games_year, gold, silver, bronze
FROM season_tallies
QUALIFY row_number() OVER (PARTITION BY noc, games_year
                           ORDER BY season, gold DESC, silver DESC, bronze DESC) = 1
