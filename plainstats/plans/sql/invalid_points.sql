-- Point ids unfit for clustering with the first reason that applies.
SELECT DISTINCT point_id,
       CASE WHEN features IS NULL THEN 'null'
            WHEN len(features) <> 8 THEN 'width'
            WHEN list_bool_or(list_transform(features, lambda x: x IS NULL)) THEN 'null_value'
            WHEN list_bool_or(list_transform(features, lambda x: NOT isfinite(x))) THEN 'not_finite' END AS reason
FROM points
WHERE features IS NULL OR len(features) <> 8
   OR NOT list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
