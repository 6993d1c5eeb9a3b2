-- uses: entries build_lookup
SELECT e.* REPLACE (coalesce(e.noc, l.noc) AS noc)
FROM entries e LEFT JOIN build_lookup l ON l.team = e.team
