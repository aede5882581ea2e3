WITH pages AS (
    SELECT response_id, if(json_valid(body), body, NULL)::JSON AS doc,
           <<json_list: doc | '$.items'>> AS items
    FROM api_responses WHERE kind = 'record_page'
), items AS (
    SELECT response_id, unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_no
    FROM pages
), reached AS (
    SELECT *, <<json_list: item | '$.fields.tags'>> AS tags,
           <<json_values: item | '$.fields.unit_cost'>> AS costs,
           flatten([<<json_values: piece | '$.text'>>
                    FOR piece IN <<json_values: item | '$.fields.item'>>]) AS texts,
           [piece FOR piece IN <<json_list: item | '$.fields.item'>>
            IF json_type(piece) = 'OBJECT' AND NOT json_exists(piece, '$.text')] AS textless,
           <<json_numbers: item | '$.fields.qty'>> AS quantities,
           json_exists(item, '$.fields.unit_cost') AS has_cost,
           len([cost FOR cost IN costs IF coalesce(json_type(cost), 'NULL') = 'NULL']) > 0
               AS no_cost
    FROM items
), found AS (
    SELECT *, unnest([
        if(len(tags) = 2 AND list_has_all(tags, ['"加急"', '"易碎"']::JSON[]), 'tagged', NULL),
        if(list_contains(texts, '"补发"'::JSON), 'resent', NULL),
        if(len(textless) > 0, 'textless', NULL),
        if(list_max(quantities) >= 100, NULL, 'not_large'),
        if(no_cost, 'no_cost', NULL),
        if(has_cost AND no_cost, 'cleared', NULL),
        if(list_contains(<<json_values: item | '$.fields.checked'>>, 'true'::JSON)
           OR list_contains(<<json_values: item | '$.fields.tags'>>, '"样品"'::JSON), NULL, 'pending')
    ]) AS filter_name
    FROM reached
)
SELECT filter_name, response_id AS source_id, item_no,
       json_extract_string(item, '$.record_id') AS record_id
FROM found WHERE filter_name IS NOT NULL
UNION ALL
SELECT 'high_bid', doc_id, 0, NULL
FROM (SELECT doc_id, if(json_valid(extra), extra, NULL)::JSON AS doc FROM ad_stats)
WHERE list_max(<<json_numbers: doc | '$.Bid'>>) >= 20
