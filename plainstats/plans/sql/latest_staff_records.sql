-- The last accepted record of each employee in the extract.
SELECT emp_id, fname, lname, address, city, state, zipcode, job_title, email, active, salary
FROM {{checked_staff_lines}} WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY file DESC, line_no DESC) = 1
