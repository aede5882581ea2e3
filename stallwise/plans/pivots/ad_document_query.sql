SELECT doc_id, stat_date, sku, campaign_title, money_spent,
       CASE WHEN placement IS NOT NULL THEN coalesce(array_to_string(placement, ', '), '') END
           AS placement_text
FROM ad_stats
WHERE ad_kind = 'template' AND <<leading: view_count>> >= 100 AND <<leading: money_spent>> < 2000
  AND (campaign_state IN ('PAUSED', 'FINISHED') OR starts_with(lower(campaign_title), 'витрина'))
ORDER BY doc_id LIMIT 5000 OFFSET 10
