-- uses: entries
SELECT * FROM entries WHERE height IS NULL AND weight IS NOT NULL
