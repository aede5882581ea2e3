SELECT accepted_day, count(*) AS accrual_count, avg(hours) AS mean_hours,
       round_even(sum(<<exact: hours>>)::DOUBLE / count(*), 0)::BIGINT AS day_hours
FROM <<deliveries>>
WHERE accepted_day IS NOT NULL AND hours > 0
GROUP BY ALL
