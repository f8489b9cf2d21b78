-- Every given centre after one k-means pass, with the points it received.
SELECT c.model, c.cluster,
       CASE WHEN s.n IS NULL THEN c.centroid ELSE list_transform(s.total, lambda t: t / s.n) END AS centroid,
       coalesce(s.n, 0) AS n
FROM seed_centroids c LEFT JOIN {{cluster_sums_per_model}} s ON c.model = s.model AND c.cluster = s.cluster
