-- uses: lookup_replace
SELECT e.* REPLACE (if(e.team = 'None', coalesce(o.team, e.team), e.team) AS team)
FROM lookup_replace e LEFT JOIN label_overrides o ON o.noc = e.noc
