-- uses: entries
SELECT * FROM entries WHERE games_year = 2012 AND sex = 'M' AND medal IS DISTINCT FROM 'Gold'
