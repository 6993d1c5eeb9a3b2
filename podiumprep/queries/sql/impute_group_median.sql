-- uses: entries
WITH medians AS (
    SELECT sex, sport, median(age) AS age, median(height) AS height, median(weight) AS weight
    FROM entries
    GROUP BY sex, sport
)
SELECT e.* REPLACE (coalesce(e.age, m.age) AS age, coalesce(e.height, m.height) AS height,
                    coalesce(e.weight, m.weight) AS weight)
FROM entries e LEFT JOIN medians m ON m.sex = e.sex AND m.sport = e.sport
