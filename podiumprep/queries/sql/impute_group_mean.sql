-- uses: entries sport_means
SELECT e.* REPLACE (coalesce(e.height, m.height) AS height, coalesce(e.weight, m.weight) AS weight)
FROM entries e LEFT JOIN sport_means m ON m.sex = e.sex AND m.sport = e.sport
