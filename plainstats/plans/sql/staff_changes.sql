-- Employees that the extract adds, lacks or changes.
WITH old AS (
  SELECT emp_id, nullif(fname, '') AS fname, nullif(lname, '') AS lname, nullif(address, '') AS address,
         nullif(city, '') AS city, nullif(state, '') AS state, nullif(zipcode, '') AS zipcode,
         nullif(job_title, '') AS job_title, nullif(email, '') AS email, nullif(active, '') AS active, salary
  FROM staff WHERE emp_id <> ''
), new AS ({{latest_staff_records}}), compared AS (
  SELECT emp_id, list_filter([
    CASE WHEN bool_and(o.fname IS DISTINCT FROM n.fname) THEN 'fname' END,
    CASE WHEN bool_and(o.lname IS DISTINCT FROM n.lname) THEN 'lname' END,
    CASE WHEN bool_and(o.address IS DISTINCT FROM n.address) THEN 'address' END,
    CASE WHEN bool_and(o.city IS DISTINCT FROM n.city) THEN 'city' END,
    CASE WHEN bool_and(o.state IS DISTINCT FROM n.state) THEN 'state' END,
    CASE WHEN bool_and(o.zipcode IS DISTINCT FROM n.zipcode) THEN 'zipcode' END,
    CASE WHEN bool_and(o.job_title IS DISTINCT FROM n.job_title) THEN 'job_title' END,
    CASE WHEN bool_and(o.email IS DISTINCT FROM n.email) THEN 'email' END,
    CASE WHEN bool_and(o.active IS DISTINCT FROM n.active) THEN 'active' END,
    CASE WHEN bool_and(o.salary IS DISTINCT FROM n.salary) THEN 'salary' END
  ], lambda c: c IS NOT NULL) AS changed_columns
  FROM old o JOIN new n USING (emp_id) GROUP BY emp_id
)
SELECT emp_id, 'new' AS change, CAST([] AS VARCHAR[]) AS changed_columns FROM new WHERE emp_id NOT IN (SELECT emp_id FROM old)
UNION ALL
SELECT DISTINCT emp_id, 'missing', CAST([] AS VARCHAR[]) FROM old
WHERE emp_id NOT IN (SELECT emp_id FROM {{parsed_staff_lines}} WHERE emp_id IS NOT NULL)
UNION ALL
SELECT emp_id, 'changed', changed_columns FROM compared WHERE len(changed_columns) > 0
