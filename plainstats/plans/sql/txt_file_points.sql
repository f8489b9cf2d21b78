-- Valid points of the space-separated files.
SELECT file, features FROM {{space_separated_points}}
