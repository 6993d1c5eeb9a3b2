-- One row per entry and measure.
-- uses: entries
SELECT *, unnest(['age', 'height', 'weight']) AS measure, unnest([age, height, weight]) AS value
FROM entries
