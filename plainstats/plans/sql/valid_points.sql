-- Valid points once each, with their arrival time.
SELECT DISTINCT point_id, features, arrived_at FROM points
WHERE features IS NOT NULL AND len(features) = 8
  AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
