-- uses: scan_csv
WITH athlete_events AS (SELECT * EXCLUDE (file_id) FROM scan_csv)
SELECT * FROM (
    -- include: etl_features
)
