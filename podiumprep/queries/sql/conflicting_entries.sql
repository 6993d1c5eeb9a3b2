-- uses: entries
WITH variety AS (
    SELECT athlete_id, games, event_name, count(*) AS entry_count,
           count(DISTINCT [COLUMNS(* EXCLUDE (athlete_id, games, event_name))])
    FROM entries
    WHERE games IS NOT NULL AND event_name IS NOT NULL
    GROUP BY athlete_id, games, event_name
)
SELECT athlete_id, games, event_name, entry_count,
       string_agg(name, ',' ORDER BY name) AS differing_columns
FROM (UNPIVOT variety ON COLUMNS(* EXCLUDE (athlete_id, games, event_name, entry_count)))
WHERE value > 1
GROUP BY ALL
