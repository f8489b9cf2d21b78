-- Typed rows of the raw extract.
SELECT * FROM {{parsed_staff_lines}}
