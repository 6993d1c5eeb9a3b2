-- uses: updates
SELECT * FROM updates
QUALIFY row_number() OVER (PARTITION BY athlete_id, games, event_name
                           ORDER BY recorded_at DESC, update_id DESC) = 1
