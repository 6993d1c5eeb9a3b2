SELECT e.noc, if(r.noc IS NULL, 'absent', 'no_region') AS reason, count(*) AS entry_count,
       o.noc IS NOT NULL AS has_override
FROM athlete_events e
LEFT JOIN noc_regions r ON r.noc = e.noc
LEFT JOIN label_overrides o ON o.noc = e.noc
WHERE e.noc IS NOT NULL AND r.region_name IS NULL
GROUP BY ALL
