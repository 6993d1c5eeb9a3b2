-- uses: entries
SELECT *, count(*) AS copies FROM entries GROUP BY ALL HAVING copies > 1
