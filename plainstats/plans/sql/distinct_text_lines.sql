-- Every line once: identical deliveries of a (source, line_no) collapse to one row.
SELECT DISTINCT source, line_no, text, written_at, arrived_at FROM text_lines
