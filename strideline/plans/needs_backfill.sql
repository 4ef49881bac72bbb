-- Activities whose telemetry has no heart-rate value at all.
-- uses: activity_streams
SELECT subject_id, activity_id, CAST(count(*) AS BIGINT) AS n_samples
FROM activity_streams GROUP BY 1, 2 HAVING count(heartrate) = 0
