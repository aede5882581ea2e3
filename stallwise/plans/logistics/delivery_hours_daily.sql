SELECT epoch_ms(day_ms + 8 * 3600000)::DATE AS hours_day, count(*) AS entry_count,
       round(avg(trunc(<<plain: avg_hours>>)))::BIGINT AS day_hours
FROM delivery_hours
WHERE day_ms IS NOT NULL AND <<plain: avg_hours>> IS NOT NULL
GROUP BY ALL
