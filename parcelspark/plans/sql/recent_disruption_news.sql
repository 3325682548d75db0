-- News of the two days before 2024-06-30 12:00 UTC, flagged when the title holds a disruption word.
SELECT news_id, title, city, score, published_at,
       coalesce(regexp_matches(lower(title), 'accident|fire|strike|closure|disruption|outage|collapse|flood|tornado|blizzard'), false) AS is_disruption
FROM news_alerts WHERE published_at >= TIMESTAMPTZ '2024-06-28 12:00:00+00'
