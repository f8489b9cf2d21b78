-- Valid points and total squared distance to the nearest given centre, per set.
SELECT model, count(*) AS n_points, sum(sq_distance) AS cost FROM {{nearest_centre_per_model}} GROUP BY model
