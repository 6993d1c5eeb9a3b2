-- uses: staged_entries
WITH cells AS (
    SELECT ['raw', 'imputed'][cell // 16 + 1] AS stage, cell // 4 % 4 + 1 AS i, cell % 4 + 1 AS j,
           ['age', 'height', 'weight', 'games_year'] AS names
    FROM range(32) t(cell)
), points AS (
    SELECT stage, names[i] AS x_column, names[j] AS y_column,
           [age, height, weight, games_year][i] AS x, [age, height, weight, games_year][j] AS y
    FROM cells LEFT JOIN staged_entries USING (stage)
)
SELECT stage, x_column, y_column, count(x + y) AS pair_count,
       CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1
             AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1 THEN corr(x, y) END AS r
FROM points
GROUP BY stage, x_column, y_column
