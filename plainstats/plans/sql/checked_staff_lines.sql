-- Extract records with the reason why one must not enter the employee table.
SELECT p.*, CASE WHEN n_fields <> 11 THEN 'fields' WHEN emp_id IS NULL THEN 'emp_id'
                 WHEN has_salary AND salary IS NULL THEN 'salary' END AS reason
FROM {{parsed_staff_lines}} p
JOIN (SELECT file, line_no, len(f) AS n_fields, coalesce(f[11], '') <> '' AS has_salary
      FROM (SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM staff_lines))
USING (file, line_no)
