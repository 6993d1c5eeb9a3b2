-- uses: season_tallies
WITH found AS (
    SELECT noc, games_year, season, count(DISTINCT (event_name, medal)) AS medals
    FROM athlete_events
    WHERE noc IS NOT NULL AND games_year IS NOT NULL AND season IN ('Summer', 'Winter')
      AND medal IN ('Gold', 'Silver', 'Bronze')
    GROUP BY ALL
), published AS (
    SELECT noc, games_year, season, gold + silver + bronze AS tally_medals
    FROM season_tallies
    QUALIFY row_number() OVER (PARTITION BY noc, games_year, season
                               ORDER BY gold DESC, silver DESC, bronze DESC) = 1
)
SELECT noc, games_year, season, coalesce(medals, 0) AS entry_medals, tally_medals,
       entry_medals - tally_medals AS difference
FROM found FULL JOIN published USING (noc, games_year, season)
