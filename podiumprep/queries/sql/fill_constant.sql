-- uses: entries
SELECT * REPLACE (coalesce(medal, 'None') AS medal) FROM entries
