-- Every served city's weather alerts and its two newest news items.
SELECT c.city, 'weather' AS kind, w.alert_id AS item_id, w.event AS text, w.start_ts AS at
FROM cities c JOIN weather_alerts w ON w.city = c.city
UNION ALL
SELECT city, 'news', news_id, title, published_at FROM (
  SELECT c.city, n.news_id, n.title, n.published_at,
         row_number() OVER (PARTITION BY c.city ORDER BY n.published_at DESC NULLS LAST, n.news_id) AS rn
  FROM cities c JOIN news_alerts n ON lower(n.city) = lower(c.city)) WHERE rn <= 2
