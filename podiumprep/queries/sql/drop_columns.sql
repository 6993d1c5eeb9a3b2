-- uses: entries
SELECT * EXCLUDE (team, games, city) FROM entries
