-- Valid points of the comma-separated files.
SELECT file, features FROM {{comma_separated_points}}
