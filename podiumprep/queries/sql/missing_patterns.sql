-- uses: entries
WITH patterns AS (
    SELECT games_year, age IS NULL AS age_missing, height IS NULL AS height_missing,
           weight IS NULL AS weight_missing, count(*) AS entry_count
    FROM entries
    WHERE games_year IS NOT NULL
    GROUP BY ALL
)
SELECT *, entry_count / sum(entry_count) OVER (PARTITION BY games_year) AS share FROM patterns
