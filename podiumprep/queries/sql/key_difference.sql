-- uses: etl_attach_regions etl_medal_table etl_attach_medals
SELECT * FROM (
    SELECT 'entries_not_tallies' AS comparison, noc
    FROM (SELECT noc FROM etl_attach_regions EXCEPT SELECT noc FROM etl_medal_table)
    UNION ALL SELECT 'tallies_not_entries', noc
    FROM (SELECT noc FROM etl_medal_table EXCEPT SELECT noc FROM etl_attach_regions)
    UNION ALL SELECT 'tallies_not_lookup', noc
    FROM (SELECT noc FROM etl_medal_table EXCEPT SELECT noc FROM noc_regions)
    UNION ALL SELECT 'final_not_lookup', noc
    FROM (SELECT noc FROM etl_attach_medals EXCEPT SELECT noc FROM noc_regions)
)
WHERE noc IS NOT NULL
