-- Nearest centre of set k4 for every valid point.
SELECT point_id, cluster FROM {{nearest_centre_per_model}} WHERE model = 'k4'
