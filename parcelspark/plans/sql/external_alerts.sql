-- Alert rows from severe active weather, high-impact recent news and traffic incidents at 2024-06-30 12:00 UTC.
WITH w AS (SELECT *, CASE severity WHEN 'Minor' THEN 2 WHEN 'Moderate' THEN 3 WHEN 'Severe' THEN 4 WHEN 'Extreme' THEN 5 ELSE 1 END AS sev
           FROM weather_alerts
           WHERE start_ts <= TIMESTAMPTZ '2024-06-30 12:00:00+00' AND end_ts >= TIMESTAMPTZ '2024-06-30 12:00:00+00'),
n AS (SELECT * FROM news_alerts WHERE published_at >= TIMESTAMPTZ '2024-06-28 12:00:00+00' AND score >= 4),
t AS (SELECT * FROM traffic_lanes WHERE incident_present = 1)
SELECT 'weather' AS rule, CASE WHEN sev >= 4 THEN 'error' ELSE 'warning' END AS level, alert_id AS item_id,
       city AS subject, NULL::VARCHAR AS detail, sev::DOUBLE AS metric FROM w WHERE sev >= 3
UNION ALL SELECT 'news', 'warning', NULL, NULL, NULL, count(*)::DOUBLE FROM n HAVING count(*) > 0
UNION ALL SELECT * FROM (SELECT 'news_item', 'info', news_id, city, title, NULL FROM n ORDER BY published_at DESC, news_id LIMIT 2)
UNION ALL SELECT 'traffic', 'warning', NULL, NULL, NULL, count(*)::DOUBLE FROM t HAVING count(*) > 0
UNION ALL SELECT * FROM (SELECT 'traffic_item', 'info', lane_id, origin_city, destination_city, NULL FROM t ORDER BY lane_id LIMIT 2)
