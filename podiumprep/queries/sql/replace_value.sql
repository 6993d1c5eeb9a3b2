-- uses: entries
SELECT * REPLACE (nullif(team, 'nan') AS team) FROM entries
