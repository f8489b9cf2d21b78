-- Points, mean and largest squared distance to the nearest given centre, per set and cluster.
SELECT model, cluster, count(*) AS n, avg(sq_distance) AS mean_sq_distance, max(sq_distance) AS max_sq_distance
FROM {{nearest_centre_per_model}} GROUP BY model, cluster
