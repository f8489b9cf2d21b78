-- Squared distance from every valid point to every given centre.
SELECT p.point_id, c.model, c.cluster,
       list_reduce(list_transform(range(1, 9), lambda i: (p.features[i] - c.centroid[i]) * (p.features[i] - c.centroid[i])), lambda a, b: a + b) AS d
FROM {{valid_points_once}} p CROSS JOIN seed_centroids c
