-- uses: delivered_lines
SELECT file_id, raw_line, reason FROM delivered_lines WHERE reason IS NOT NULL
