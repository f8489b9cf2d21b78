-- Every line as a plain-text file holds it: null ones are blank.
SELECT source, coalesce(text, '') AS text FROM (SELECT DISTINCT source, line_no, text FROM text_lines)
