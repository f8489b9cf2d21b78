-- Shift of one k-means pass per set: summed squared moves of the centres that received points.
SELECT c.model,
       coalesce(sum(list_reduce(list_transform(range(1, 9), lambda i: (s.total[i] / s.n - c.centroid[i]) * (s.total[i] / s.n - c.centroid[i])), lambda a, b: a + b)), 0) AS shift,
       CAST(count(s.n) AS INTEGER) AS moved
FROM seed_centroids c LEFT JOIN {{cluster_sums_per_model}} s ON c.model = s.model AND c.cluster = s.cluster
GROUP BY c.model
