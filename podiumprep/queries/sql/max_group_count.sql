-- uses: group_count
SELECT max(entry_count) AS entry_count FROM group_count
