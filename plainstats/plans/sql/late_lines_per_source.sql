-- Lines per source, those arriving over an hour after they were written, and their share.
SELECT source, count(*) AS n_lines,
       count(*) FILTER (WHERE epoch(arrived_at)::BIGINT - epoch(written_at)::BIGINT > 3600) AS n_late,
       count(*) FILTER (WHERE epoch(arrived_at)::BIGINT - epoch(written_at)::BIGINT > 3600) / count(*) AS share_late
FROM (SELECT DISTINCT source, line_no, written_at, arrived_at FROM text_lines)
GROUP BY source
