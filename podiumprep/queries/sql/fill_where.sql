-- uses: entries
SELECT * REPLACE (if(height IS NULL AND sex = 'M' AND season = 'Winter', 180, height) AS height)
FROM entries
