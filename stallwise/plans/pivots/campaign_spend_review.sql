WITH numbers AS (
    SELECT coalesce(campaign_id, '') AS campaign, coalesce(sku, '') AS product,
           <<leading: money_spent>>::DECIMAL(28, 9) AS spent,
           (<<leading: orders_money>> + <<leading: models_money>>)::DECIMAL(28, 9) AS earned,
           <<leading: order_count>>::DECIMAL(28, 9) AS orders,
           spent > 0 AND orders + <<leading: model_count>> <= 0 AS idle,
           <<leading: view_count>>::DECIMAL(28, 9) AS views,
           <<leading: click_count>>::DECIMAL(28, 9) AS clicks
    FROM ad_stats WHERE ad_kind = 'template'
)
SELECT (2 - grouping(campaign) - grouping(product))::INT AS depth,
       coalesce(campaign, '') AS campaign_id, coalesce(product, '') AS sku,
       sum(spent)::DOUBLE AS spend, sum(earned)::DOUBLE AS revenue,
       count(*) FILTER (idle) AS idle_docs,
       coalesce(sum(spent) FILTER (idle), 0)::DOUBLE AS wasted,
       sum(least(spent, earned))::DOUBLE AS recovered, sum(abs(earned - spent))::DOUBLE AS gap,
       greatest(sum(spent) - sum(earned), 0)::DOUBLE AS loss,
       CASE WHEN sum(views) > 0 THEN floor(1000 * sum(clicks) / sum(views) + 0.5)
            ELSE 0 END::BIGINT AS clicks_per_mille,
       (count(*) FILTER (idle) > sum(orders) OR sum(views) <= 0)::INT AS needs_review
FROM numbers GROUP BY ROLLUP (campaign, product) HAVING count(*) > 0
