-- Rows and mean non-null salary per state and job title.
SELECT state, job_title, count(*) AS n, avg(salary) AS avg_salary FROM staff GROUP BY state, job_title
