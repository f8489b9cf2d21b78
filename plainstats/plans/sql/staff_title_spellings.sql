-- Job titles written in more than one way, by lower-cased trimmed title.
SELECT title_key, count(*) AS n_variants, sum(n)::BIGINT AS n_rows, list_sort(list(job_title)) AS variants
FROM (SELECT lower(trim(job_title)) AS title_key, job_title, count(*) AS n FROM staff
      WHERE job_title IS NOT NULL GROUP BY ALL)
GROUP BY title_key HAVING count(*) > 1
