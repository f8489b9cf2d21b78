-- The first five parsed extract rows by last name, then first name, nulls first.
SELECT CAST(row_number() OVER (ORDER BY lname NULLS FIRST, fname NULLS FIRST) AS INTEGER) AS pos, fname, lname
FROM (SELECT fname, lname FROM {{parsed_staff_lines}} ORDER BY lname NULLS FIRST, fname NULLS FIRST LIMIT 5)
