-- Nearest given centre of every valid point in every set; lowest index on ties.
SELECT point_id, model, cluster, d AS sq_distance FROM (
  SELECT *, row_number() OVER (PARTITION BY point_id, model ORDER BY d, cluster) AS r
  FROM {{point_centre_distances}}
) WHERE r = 1
