SELECT athlete_id::VARCHAR AS athlete_id, games, event_name, games_year::DOUBLE AS games_year
FROM athlete_events
