WITH cells AS (
    SELECT processed_at AS cell_text FROM order_lines
    UNION ALL SELECT accepted_on FROM accruals
    UNION ALL SELECT stat_date FROM ad_stats
), counted AS (
    SELECT cell_text, count(*) AS cell_count, <<trimmed: cell_text>> AS bare,
           CASE WHEN regexp_full_match(bare, '\d+(\.0)?') THEN try_cast(bare AS DOUBLE) END AS n,
           CASE WHEN n >= 1e12 THEN n WHEN n >= 1e9 THEN n * 1000 END AS millis
    FROM cells GROUP BY cell_text
)
SELECT cell_text, cell_count,
       CASE WHEN millis < 253402300800000 THEN epoch_ms(millis::BIGINT)::DATE
            WHEN regexp_full_match(bare, '\d\d\.\d\d\.\d{4}')
                THEN try_strptime(bare, '%d.%m.%Y')::DATE
            ELSE <<day: bare>> END AS parsed_day,
       strftime(parsed_day, '%Y/%-m/%-d') AS key_text,
       epoch_ms(parsed_day) - 8 * 3600000 AS midnight_ms
FROM counted
