-- Valid lines of the comma-separated point files as vectors.
SELECT file, line_no, features FROM {{parsed_point_lines}} WHERE file LIKE '%.csv' AND features IS NOT NULL
