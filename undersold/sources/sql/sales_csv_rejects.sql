-- uses: judged_lines
SELECT line_id, file_name, reason, line_text FROM judged_lines WHERE reason IS NOT NULL
