-- The names of every employee.
SELECT fname, lname FROM staff
