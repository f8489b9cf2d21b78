-- Nearest centre of set k6 for every valid point.
SELECT point_id, cluster, sq_distance FROM {{nearest_centre_per_model}} WHERE model = 'k6'
