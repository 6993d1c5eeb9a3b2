-- uses: entries updates
SELECT * FROM entries UNION ALL BY NAME SELECT * EXCLUDE (recorded_at, received_at) FROM updates
