-- Distinct job titles of the staff table, null counted as one value.
SELECT count(*) AS n FROM (SELECT DISTINCT job_title FROM staff)
