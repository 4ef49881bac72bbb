-- Heart-rate and GPS coverage of each activity over all its samples.
-- uses: streams_with_hr
SELECT subject_id, activity_id, CAST(count(heartrate) AS BIGINT) AS n_hr_samples,
  CAST(count(latitude) AS BIGINT) AS n_gps_samples, min(latitude) AS first_lat, min(longitude) AS first_lon,
  max(hr_source) AS hr_source
FROM streams_with_hr GROUP BY 1, 2
