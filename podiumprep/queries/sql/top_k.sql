SELECT row_number() OVER (ORDER BY count(*) DESC, event_name)::INT AS place, event_name,
       count(*) AS entry_count
FROM athlete_events
WHERE event_name IS NOT NULL
GROUP BY event_name
QUALIFY place <= 20
