SELECT sport, count(athlete_name) AS entry_count
FROM athlete_events
WHERE sport IS NOT NULL
GROUP BY sport
