-- uses: country_labels
WITH relabelled AS (
    SELECT e.noc, e.team AS raw_team, if(l.noc IS NULL, 'None', l.team) AS clean_team, athlete_id
    FROM athlete_events e LEFT JOIN country_labels l ON l.noc = e.noc
)
SELECT noc, raw_team, clean_team, count(*) AS entry_count,
       count(DISTINCT athlete_id) AS athlete_count
FROM relabelled
WHERE noc IS NOT NULL AND raw_team IS NOT NULL AND raw_team IS DISTINCT FROM clean_team
GROUP BY ALL
