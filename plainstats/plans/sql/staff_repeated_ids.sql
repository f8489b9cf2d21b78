-- Employee ids on two or more rows, with their rows and distinct versions.
SELECT emp_id, sum(c)::BIGINT AS n_rows, count(*) AS n_versions FROM (
  SELECT emp_id, fname, lname, address, city, state, zipcode, job_title, email, active, salary, count(*) AS c
  FROM staff WHERE emp_id IS NOT NULL
  GROUP BY ALL
) GROUP BY emp_id HAVING sum(c) >= 2
