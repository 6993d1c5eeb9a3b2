-- uses: entries
SELECT * FROM entries WHERE games_year = 2016
