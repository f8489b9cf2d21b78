-- The three employee reports over the raw extract as one table.
SELECT 'first_five' AS report, pos, fname, lname, NULL::VARCHAR AS job_title, NULL::BIGINT AS n, NULL::DOUBLE AS avg_salary
FROM {{first_five_parsed_staff_by_name}}
UNION ALL SELECT 'title_count', NULL, NULL, NULL, NULL, n, NULL FROM {{parsed_staff_title_count_with_null}}
UNION ALL SELECT 'title_stats', NULL, NULL, NULL, job_title, n, avg_salary FROM {{parsed_staff_title_headcount_and_mean_salary}}
