-- Mean vector of each non-empty cluster per given set.
SELECT model, cluster, list_transform(total, lambda t: t / n) AS centroid FROM {{cluster_sums_per_model}}
