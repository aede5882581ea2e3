SELECT order_day, product_id,
       concat('{"fields":{"order_day":', epoch_ms(order_day) - 8 * 3600000,
              ',"product_id":', coalesce(to_json(product_id)::VARCHAR, 'null'),
              ',"qty_sum":', qty_sum,
              ',"price_sum":', rtrim(rtrim(round(<<exact: price_sum>>, 2)::VARCHAR, '0'), '.'),
              '}}') AS record_json
FROM <<daily_product_summary>>
