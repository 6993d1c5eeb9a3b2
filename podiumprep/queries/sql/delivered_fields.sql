-- Every line after a header, with its fields as f if it has exactly fifteen.
WITH lines AS (
    SELECT file_id, unnest(regexp_split_to_array(csv_text, '\r\n|\n|\r')[2:]) AS raw_line
    FROM entry_files
)
SELECT file_id, raw_line,
       CASE WHEN regexp_full_match(raw_line || ',', '(?:("(?:[^"]|"")*"|[^",][^,]*|),){15}') THEN [
           nullif(nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), ''), 'NA')
           FOR x IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
       ] END AS f
FROM lines
WHERE raw_line <> ''
