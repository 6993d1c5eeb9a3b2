-- uses: sexed_entries
SELECT sport, sex, name AS measure, (floor(value / 5) * 5)::BIGINT AS band_start,
       count(*) AS entry_count, count(*) FILTER (medal <> 'None') AS medal_rows,
       avg((medal <> 'None')::INT) AS medal_rate
FROM (UNPIVOT sexed_entries ON age, height, weight)
WHERE sport IS NOT NULL
GROUP BY ALL
