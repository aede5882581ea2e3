SELECT product_id, record_no, count(*) OVER (PARTITION BY product_id) AS listings,
       coalesce(seller_code, '') AS seller_code, coalesce(category, '') AS category,
       <<plain_or_zero: list_price>> AS list_price, <<plain_or_zero: cost_rub>> AS cost_rub,
       <<plain_or_zero: cost_rmb>> AS cost_rmb, <<plain_or_zero: fee_rate>> AS fee_rate,
       <<plain_or_zero: fixed_fee>> AS fixed_fee,
       CASE WHEN volume > 0 THEN volume ELSE 1 END::DOUBLE AS litres,
       coalesce(light_small, false) AS light_small
FROM (
    SELECT *, round(depth_mm::BIGINT * width_mm * height_mm * 0.000001, 2) AS volume FROM products
)
WHERE <<filled: product_id>>
QUALIFY record_no = min(record_no) OVER (PARTITION BY product_id)
