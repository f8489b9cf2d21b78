-- Valid lines of the space-separated point files as vectors.
SELECT file, line_no, features FROM {{parsed_point_lines}} WHERE file LIKE '%.txt' AND features IS NOT NULL
