-- uses: entries
SELECT * FROM entries WHERE medal IS DISTINCT FROM 'Gold'
