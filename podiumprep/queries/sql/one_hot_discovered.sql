SELECT sport, row_number() OVER (ORDER BY sport)::INT AS position, count(*) AS ones,
       (SELECT count(*) FROM athlete_events) - count(*) AS zeros
FROM athlete_events
WHERE sport IS NOT NULL
GROUP BY sport
