-- The distinct job titles, null included.
SELECT DISTINCT job_title FROM staff
