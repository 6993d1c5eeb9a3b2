SELECT noc,
       coalesce(o.team, nullif(r.region_name, 'nan')) AS team,
       coalesce(o.region_name, r.region_name) AS region_name
FROM noc_regions r FULL JOIN label_overrides o USING (noc)
