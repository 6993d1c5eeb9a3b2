SELECT athlete_id, count(*) FILTER (medal = 'Gold') AS gold,
       count(*) FILTER (medal = 'Silver') AS silver, count(*) FILTER (medal = 'Bronze') AS bronze,
       count(*) AS total
FROM athlete_events
WHERE medal IN ('Gold', 'Silver', 'Bronze')
GROUP BY athlete_id
