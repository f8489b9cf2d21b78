-- Distinct job titles of the parsed extract, null counted as one value.
SELECT count(*) AS n FROM (SELECT DISTINCT job_title FROM {{parsed_staff_lines}})
