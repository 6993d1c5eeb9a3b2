SELECT games, sport, count(athlete_name) AS entry_count
FROM athlete_events
WHERE games IS NOT NULL AND sport IS NOT NULL
GROUP BY games, sport
QUALIFY entry_count = max(entry_count) OVER (PARTITION BY games)
