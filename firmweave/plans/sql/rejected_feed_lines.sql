SELECT file_name, line_no, line_text, reason FROM judged_feed_lines WHERE reason IS NOT NULL
