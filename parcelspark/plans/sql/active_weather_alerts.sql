-- Weather alerts in force at 2024-06-30 12:00 UTC with their model-scale severity.
SELECT alert_id, city, event, severity,
       CASE severity WHEN 'Minor' THEN 1 WHEN 'Moderate' THEN 2 WHEN 'Severe' THEN 3 WHEN 'Extreme' THEN 4 ELSE 0 END AS severity_score,
       start_ts, end_ts
FROM weather_alerts
WHERE start_ts <= TIMESTAMPTZ '2024-06-30 12:00:00+00' AND end_ts >= TIMESTAMPTZ '2024-06-30 12:00:00+00'
