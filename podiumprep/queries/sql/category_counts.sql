-- uses: fill_constant
SELECT name AS column_name, value AS category, count(*) AS entry_count
FROM (UNPIVOT fill_constant ON sex, season, medal, noc, team)
GROUP BY ALL
