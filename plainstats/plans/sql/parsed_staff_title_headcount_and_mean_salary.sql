-- Rows and mean non-null salary per job title of the parsed extract.
SELECT job_title, count(*) AS n, avg(salary) AS avg_salary FROM {{parsed_staff_lines}} GROUP BY job_title
