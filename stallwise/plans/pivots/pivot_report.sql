WITH kept AS (
    SELECT coalesce(campaign_title, '') AS title, coalesce(sku, '') AS item,
           coalesce(campaign_state, '') AS state, <<leading: money_spent>> AS spent,
           <<leading: orders_money>> + <<leading: models_money>> AS earned,
           <<leading: click_count>> AS clicks
    FROM ad_stats
    WHERE ad_kind = 'template' AND spent BETWEEN 1 AND 5000
      AND (campaign_state IN ('RUNNING', 'PAUSED') OR contains(lower(campaign_title), 'boost'))
)
SELECT (2 - grouping(title) - grouping(item))::INT AS depth,
       coalesce(title, '') AS campaign_title, coalesce(item, '') AS sku, campaign_state,
       count(*) FILTER (state = campaign_state) AS docs,
       coalesce(sum(spent) FILTER (state = campaign_state), 0) AS spend,
       coalesce(sum(earned) FILTER (state = campaign_state), 0) AS revenue,
       coalesce(avg(clicks) FILTER (state = campaign_state), 0) AS avg_clicks,
       CASE WHEN revenue = 0 THEN 0 ELSE 100 * spend / revenue END AS cost_share
FROM kept JOIN (SELECT DISTINCT state AS campaign_state FROM kept) ON true
GROUP BY campaign_state, ROLLUP (title, item)
