-- uses: imputed_entries
WITH scaled AS (
    SELECT CASE WHEN COLUMNS(*) = min(COLUMNS(*)) OVER () THEN 0
                WHEN COLUMNS(*) = max(COLUMNS(*)) OVER () THEN 19
                ELSE floor((COLUMNS(*) - min(COLUMNS(*)) OVER ()) * 20
                           / (max(COLUMNS(*)) OVER () - min(COLUMNS(*)) OVER ())) END::INT
    FROM (SELECT age, height, weight, games_year::DOUBLE AS games_year FROM imputed_entries)
), pairs AS (
    SELECT unnest(['age', 'age', 'age', 'height', 'height', 'weight']) AS x_column,
           unnest(['height', 'weight', 'games_year', 'weight', 'games_year', 'games_year'])
               AS y_column,
           unnest([age, age, age, height, height, weight]) AS x_bin,
           unnest([height, weight, games_year, weight, games_year, games_year]) AS y_bin
    FROM scaled
)
SELECT *, count(*) AS entry_count FROM pairs WHERE x_bin + y_bin IS NOT NULL GROUP BY ALL
