-- uses: etl_medal_table
WITH athlete_events AS (
    WITH athlete_events AS (
        WITH athlete_events AS (
            SELECT e.*, t.noc IS NOT NULL AS had_tally
            FROM athlete_events e
            LEFT JOIN etl_medal_table t ON t.noc = e.noc AND t.games_year = e.games_year
        )
        SELECT * FROM (
            -- include: standardize_spellings
        )
    )
    SELECT * FROM (
        -- include: impute_from_own_entries
    )
)
SELECT * EXCLUDE (had_tally), NOT bool_or(had_tally) AS saved
FROM (
    -- include: etl_features
)
GROUP BY ALL
