SELECT DISTINCT team FROM athlete_events
