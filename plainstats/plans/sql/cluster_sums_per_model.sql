-- Points and element-wise coordinate sums per set and non-empty cluster.
SELECT a.model, a.cluster, count(*) AS n,
       [sum(p.features[1]), sum(p.features[2]), sum(p.features[3]), sum(p.features[4]),
        sum(p.features[5]), sum(p.features[6]), sum(p.features[7]), sum(p.features[8])] AS total
FROM {{nearest_centre_per_model}} a JOIN {{valid_points_once}} p ON a.point_id = p.point_id
GROUP BY a.model, a.cluster
