-- uses: entries latest_updates
SELECT * FROM entries ANTI JOIN latest_updates USING (athlete_id, games, event_name)
UNION ALL
SELECT * EXCLUDE (update_id, recorded_at, received_at, withdrawn)
FROM latest_updates WHERE NOT withdrawn
