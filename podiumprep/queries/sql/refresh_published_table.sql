-- uses: merge_entry_updates
WITH athlete_events AS (SELECT * FROM merge_entry_updates)
SELECT * FROM (
    -- include: etl_features
)
