-- uses: entries
SELECT e.* REPLACE (if(r.noc IS NULL, 'None', r.region_name) AS team)
FROM entries e LEFT JOIN noc_regions r ON r.noc = e.noc
