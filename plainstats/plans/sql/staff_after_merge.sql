-- The employee table after the extract's records have replaced those of the same employees.
SELECT emp_id, fname, lname, address, city, state, zipcode, job_title, email, active, salary FROM staff
WHERE emp_id IS NULL OR emp_id NOT IN (SELECT emp_id FROM {{latest_staff_records}})
UNION ALL SELECT * FROM {{latest_staff_records}}
