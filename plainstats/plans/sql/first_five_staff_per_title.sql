-- The first five staff rows of every job title by last name, then first name.
SELECT job_title, CAST(pos AS INTEGER) AS pos, fname, lname FROM (
  SELECT job_title, fname, lname,
         row_number() OVER (PARTITION BY job_title ORDER BY lname NULLS FIRST, fname NULLS FIRST) AS pos
  FROM staff
) WHERE pos <= 5
