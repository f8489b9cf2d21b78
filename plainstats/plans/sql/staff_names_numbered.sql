-- Every staff row's names numbered in last-name, first-name order.
SELECT row_number() OVER (ORDER BY lname NULLS FIRST, fname NULLS FIRST) AS pos, fname, lname FROM staff
