-- Valid points once each: 8 non-null finite values.
SELECT DISTINCT point_id, features FROM points
WHERE features IS NOT NULL AND len(features) = 8
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
