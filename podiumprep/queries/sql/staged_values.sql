-- uses: staged_entries
SELECT stage, unnest(['age', 'height', 'weight']) AS measure, unnest([age, height, weight]) AS value
FROM staged_entries
