-- Distinct non-null job titles.
SELECT count(DISTINCT job_title) AS n FROM staff
