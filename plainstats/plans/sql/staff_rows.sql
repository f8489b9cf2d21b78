-- The employee table as it is.
SELECT * FROM staff
