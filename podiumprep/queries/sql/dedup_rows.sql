-- uses: entries
SELECT DISTINCT * FROM entries
