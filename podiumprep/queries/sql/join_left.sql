-- uses: entries
SELECT e.*, region_name, notes
FROM entries e LEFT JOIN noc_regions r ON r.noc IS NOT DISTINCT FROM e.noc
