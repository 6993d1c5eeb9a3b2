-- uses: etl_clean_athletes country_labels
SELECT e.*, l.region_name FROM etl_clean_athletes e LEFT JOIN country_labels l ON l.noc = e.noc
