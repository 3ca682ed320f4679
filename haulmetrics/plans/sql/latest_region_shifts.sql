-- The newest trip-based shift row of every city (nulls last; ties by earlier start, then end).
SELECT geo_region_id, created_at, shift_start, shift_end, shift_end < shift_start AS is_overnight FROM (
  SELECT geo_region_id, created_at,
         CAST(engagement_start_hour * 3600 + engagement_start_minutes * 60 AS INTEGER) AS shift_start,
         CAST(engagement_end_hour * 3600 + engagement_end_minutes * 60 AS INTEGER) AS shift_end,
         row_number() OVER (PARTITION BY geo_region_id
                            ORDER BY created_at DESC NULLS LAST,
                                     engagement_start_hour * 3600 + engagement_start_minutes * 60,
                                     engagement_end_hour * 3600 + engagement_end_minutes * 60) AS rn
  FROM shift_timings WHERE engagement_type = 3)
WHERE rn = 1
