WITH marked AS (
    SELECT *, coalesce(list_has_any([upper(name) FOR name IN placement],
                                    ['PLACEMENT_SMART', 'PLACEMENT_CARD']), false) AS left_out
    FROM <<documents>>
    WHERE ad_kind = 'template' AND ad_day IS NOT NULL AND sku IS NOT NULL
)
SELECT ad_day, sku, count(*) FILTER (NOT left_out) AS kept_docs,
       count(*) FILTER (left_out) AS excluded_docs,
       coalesce(sum(<<loose: order_count>>) FILTER (NOT left_out), 0) AS kept_orders,
       coalesce(sum(<<loose: money_spent>>) FILTER (NOT left_out), 0) AS kept_spent,
       coalesce(sum(<<loose: money_spent>>) FILTER (left_out), 0) AS excluded_spent
FROM marked GROUP BY ALL
