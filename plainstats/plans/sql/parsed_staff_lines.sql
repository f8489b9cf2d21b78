-- The raw employee extract parsed into the typed 11-column table (one row per
-- line that is not blank), as a reusable CTE body.
SELECT file, line_no,
       nullif(f[1], '') AS emp_id, nullif(f[2], '') AS fname, nullif(f[3], '') AS lname,
       nullif(f[4], '') AS address, nullif(f[5], '') AS city, nullif(f[6], '') AS state,
       nullif(f[7], '') AS zipcode, nullif(f[8], '') AS job_title, nullif(f[9], '') AS email,
       nullif(f[10], '') AS active,
       CASE WHEN regexp_full_match(f[11], '-?[0-9]+') THEN TRY_CAST(f[11] AS INTEGER) END AS salary
FROM (
  SELECT file, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f,
         regexp_replace(line, '\r$', '') AS clean
  FROM staff_lines
) WHERE trim(replace(clean, chr(9), ' ')) <> ''
