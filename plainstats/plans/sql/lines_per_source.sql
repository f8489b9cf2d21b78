-- Lines of each source.
SELECT source, count(*) AS n_lines FROM (SELECT DISTINCT source, line_no FROM text_lines) GROUP BY source
