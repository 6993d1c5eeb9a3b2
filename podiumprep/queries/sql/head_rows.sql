-- uses: entries
SELECT row_number() OVER (ORDER BY e)::INT AS position, *
FROM (SELECT * FROM entries ORDER BY ALL LIMIT 5) e
