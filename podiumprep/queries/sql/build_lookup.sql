WITH lookup AS (
    SELECT team, first(noc ORDER BY games_year DESC NULLS LAST, noc DESC) AS noc,
           count(DISTINCT noc) AS code_count
    FROM athlete_events
    WHERE team IS NOT NULL AND noc IS NOT NULL
    GROUP BY team
)
SELECT *, team = max(team) OVER (PARTITION BY noc) AS wins_inverse FROM lookup
