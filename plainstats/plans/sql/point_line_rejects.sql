-- Point lines that cannot serve as 8-dimensional points, with the reason.
SELECT file, line_no, line, reason FROM {{parsed_point_lines}} WHERE reason IS NOT NULL
