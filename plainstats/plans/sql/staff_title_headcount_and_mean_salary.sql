-- Rows and mean non-null salary per job title, null a group of its own.
SELECT job_title, count(*) AS n, avg(salary) AS avg_salary FROM staff GROUP BY job_title
