-- uses: entries
SELECT e.* REPLACE (coalesce(o.team, e.team) AS team)
FROM entries e LEFT JOIN label_overrides o ON o.noc = e.noc
