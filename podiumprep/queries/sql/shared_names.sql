WITH bearers AS (
    SELECT *, count(*) FILTER (medal <> 'None') OVER (PARTITION BY athlete_name, athlete_id) AS own
    FROM athlete_events
    WHERE athlete_name IS NOT NULL
)
SELECT athlete_name, count(DISTINCT athlete_id) AS athlete_count, count(*) AS entry_count,
       count(*) FILTER (medal <> 'None') AS medal_rows, max(own) AS most_by_one
FROM bearers
GROUP BY athlete_name
HAVING athlete_count > 1
