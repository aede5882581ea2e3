-- Pieces that several statements share. Arguments are $1, $2 and so on.

-- term trimmed: a cell without white space at either end
regexp_replace($1, '^[\s\x{A0}]+|[\s\x{A0}]+\z', '', 'g')

-- term filled: whether a cell is not blank
coalesce(<<trimmed: $1>>, '') != ''

-- term day: the first year-month-day in a cell
try_strptime(
    regexp_replace(regexp_extract($1, '\d{4}[-/.]\d\d?[-/.]\d\d?'), '\D', '-', 'g'), '%Y-%m-%d'
)::DATE

-- term plain: digits with an optional minus and fraction, else null
CASE WHEN regexp_full_match(<<trimmed: $1>>, '-?\d+(\.\d+)?')
     THEN try_cast(<<trimmed: $1>> AS DOUBLE) END

-- term plain_or_zero: the plain number, else 0
coalesce(<<plain: $1>>, 0)

-- term strict: the plain number once spaces are gone and commas are dots
<<plain: replace(replace($1, ' ', ''), ',', '.')>>

-- term one_mark: text with the thousands mark dropped and the decimal mark as a dot
CASE WHEN NOT (contains($1, ',') AND contains($1, '.')) THEN replace($1, ',', '.')
     WHEN instr(reverse($1), ',') < instr(reverse($1), '.')
         THEN replace(replace($1, '.', ''), ',', '.')
     ELSE replace($1, ',', '') END

-- term loose: the one number among a cell's digits and marks, else 0
coalesce(try_cast(
    regexp_extract(<<one_mark: regexp_replace($1, '[^0-9,.-]', '', 'g')>>, '^-?(\d+\.?\d*|\.\d+)\z')
    AS DOUBLE), 0)

-- term leading: the number that a cell starts with, else 0
coalesce(try_cast(
    regexp_extract(<<one_mark: regexp_replace($1, '[\s\x{A0}]', '', 'g')>>,
                   '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AS DOUBLE), 0)

-- term unsigned: the first run of digits with its fraction, else 0
coalesce(try_cast(
    replace(regexp_extract(replace($1, ' ', ''), '\d+([.,]\d+)?'), ',', '.') AS DOUBLE), 0)

-- term whole: the unsigned number, rounded half to even
round_even(<<unsigned: $1>>, 0)::BIGINT

-- term clean_id: an id without the fraction or exponent that a spreadsheet gave it
CASE WHEN regexp_full_match(<<trimmed: $1>>, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
     THEN trunc(try_cast(<<trimmed: $1>> AS DOUBLE))::HUGEINT::VARCHAR
     ELSE nullif(<<trimmed: $1>>, '') END

-- term exact: a number as a decimal, so that halves are exact
CAST($1 AS DECIMAL(28, 4))

-- term ratio: $1 / $2 to a multiple of $3 in integers, halves away from zero; 0 unless $2 > 0
CASE WHEN $2 > 0 THEN
    (sign($1) * ((2 * abs(($1) * 10000000000)::HUGEINT * round(1 / $3)::HUGEINT
                  + (($2) * 10000000000)::HUGEINT)
                 // (2 * (($2) * 10000000000)::HUGEINT)))::DECIMAL(24, 0) * $3
ELSE 0 END

-- term days: the days from $1 to $2
SELECT unnest(generate_series(DATE '$1', DATE '$2', INTERVAL 1 DAY))::DATE AS target_day

-- term report_days: the days of the ready-made reports
<<days: 2025-08-28 | 2025-09-03>>

-- term lines: order lines with their cells read
SELECT *, <<day: processed_at>> AS order_day, <<plain_or_zero: qty>> AS units,
       <<unsigned: shipped_amount>> AS amount,
       <<trimmed: status>> IS DISTINCT FROM '已取消' AS live
FROM order_lines

-- term line_hash: the hash that identifies an order line
md5(concat(order_no, chr(31), shipment_no, chr(31), processed_at, chr(31), seller_code))

-- term deliveries: delivery accruals with their cells read
SELECT *, <<day: accepted_on>> AS accepted_day, <<unsigned: logistics>> AS fee,
       <<unsigned: avg_hours>> AS hours
FROM accruals WHERE <<trimmed: accrual_type>> = 'Доставка покупателю'

-- term barcode_product: the product id in a barcode
replace(regexp_replace($1, 'OZN', ''), '"', '')

-- term sums: window sums and the peak per keys $1, for the target days from $2 to $3
SELECT target_day, $1,
       coalesce(sum(units) FILTER (target_day - order_day < 7), 0) AS sum_7,
       coalesce(sum(units) FILTER (target_day - order_day < 14), 0) AS sum_14,
       coalesce(sum(units) FILTER (target_day - order_day < 28), 0) AS sum_28,
       coalesce(sum(units) FILTER (target_day - order_day < 60), 0) AS sum_60,
       sum(units) AS sum_90,
       trunc(coalesce(max(units) FILTER (target_day - order_day < 28), 0))::BIGINT
           AS max_daily_sales
FROM (SELECT $1, order_day, sum(units) AS units FROM <<lines>> GROUP BY ALL)
JOIN <<days: $2 | $3>> ON order_day BETWEEN target_day - 89 AND target_day
GROUP BY ALL

-- term speed: the sums with the estimate from the three strongest windows
WITH ranked AS (
    SELECT *, list_sort([{'down': -sum_7 / 7, 'days': 7}, {'down': -sum_14 / 14, 'days': 14},
                         {'down': -sum_28 / 28, 'days': 28}, {'down': -sum_60 / 60, 'days': 60},
                         {'down': -sum_90 / 90, 'days': 90}]) AS best
    FROM <<sums: $1 | $2 | $3>>
), means AS (
    SELECT *, -best[1].down AS a, -best[2].down AS b, -best[3].down AS c, a + b + c AS total
    FROM ranked
)
SELECT * EXCLUDE (best, a, b, c, total),
       concat_ws(',', best[1].days, best[2].days, best[3].days) AS top_windows,
       CASE WHEN total > 0
            THEN trunc(a * (a / total)) + trunc(b * (b / total)) + trunc(c * (c / total))
            ELSE 0 END::BIGINT AS daily_sales
FROM means

-- term own_days: the whole days that quantity $1 lasts
CASE WHEN daily_sales = 0 THEN 0 ELSE trunc($1 / daily_sales) END::BIGINT

-- term cover: cumulative days of cover per product, for the target days from $1 to $2
SELECT *, <<own_days: shelf_qty>> AS shelf_days,
       shelf_days + <<own_days: inbound_qty>> AS inbound_days,
       inbound_days + <<own_days: overseas_qty>> AS overseas_days,
       overseas_days + <<own_days: express_qty>> AS express_days,
       express_days + <<own_days: fast_qty>> AS fast_days,
       fast_days + <<own_days: slow_qty>> AS slow_days,
       slow_days + <<own_days: local_qty>> AS local_days,
       local_days + <<own_days: purchased_qty>> AS purchased_days
FROM (
    SELECT stock.*, target_day, coalesce(daily_sales, 0) AS daily_sales,
           coalesce(max_daily_sales, 0) AS max_daily_sales
    FROM <<stock_by_stage>> AS stock
    JOIN <<days: $1 | $2>> ON true
    LEFT JOIN <<speed: product_id | $1 | $2>> USING (product_id, target_day)
)

-- term tariff_lines: live lines with both tariffs, for the order days and day_hours in $1
WITH terms AS (
    SELECT order_day, day_hours, coef, pct FROM $1 JOIN fee_rules ON rule_kind = 'hours'
    QUALIFY row_number() OVER (PARTITION BY order_day ORDER BY abs(low - day_hours), rule_no) = 1
), volumes AS (
    SELECT * FROM fee_rules WHERE rule_kind = 'volume'
), sized AS (
    SELECT l.*, day_hours, coef, pct, light_small, coalesce(litres, 1) AS litres
    FROM <<lines>> AS l JOIN terms USING (order_day)
    LEFT JOIN <<product_catalog>> USING (product_id)
    WHERE live
), based AS (
    SELECT *, 46 + 10 * greatest(0, ceil(litres - 1)) AS old_base,
           coalesce((SELECT arg_min(base_fee, rule_no) FROM volumes
                     WHERE litres BETWEEN low AND high),
                    (SELECT arg_max(base_fee, rule_no) FROM volumes)) AS new_base
    FROM sized
)
SELECT *, old_base * coef + amount * pct / 100 AS old_fee,
       new_base * coef + amount * pct / 100 AS new_fee,
       CASE WHEN order_day < DATE '2025-09-01' THEN old_fee ELSE new_fee END AS tariff_fee
FROM based

-- term costs: exact quantity, amount and fee per day and product, for the days and hours in $1
WITH booked AS (
    SELECT shipment_or_service AS shipment_no, sum(fee) AS accrued FROM <<deliveries>>
    WHERE <<filled: shipment_or_service>> AND accepted_day IN (SELECT order_day FROM $1)
    GROUP BY ALL
), totals AS (
    SELECT order_day, product_id, day_hours, sum(<<whole: qty>>)::BIGINT AS qty,
           sum(<<exact: amount>>) AS amount,
           sum(CAST(CASE WHEN light_small THEN 11 * <<whole: qty>> WHEN accrued > 0 THEN accrued
                         ELSE tariff_fee END AS DECIMAL(28, 8))) AS fee
    FROM <<tariff_lines: $1>> LEFT JOIN booked USING (shipment_no)
    GROUP BY order_day, product_id, day_hours
)
SELECT *, CASE WHEN qty > 0 THEN amount / qty ELSE 0 END AS avg_price,
       CASE WHEN qty > 0 THEN fee / qty ELSE 0 END AS avg_fee
FROM totals

-- term old_key: the text under key $1 of a document's extra
CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$1') END

-- term json_list: the elements of the list at path $2 of JSON value $1; null if there is no list
CASE WHEN json_type($1, $2) = 'ARRAY' THEN json_extract(json_extract($1, $2), '$[*]') END

-- term json_values: the elements of that list, or else the one value there, null if it is absent
coalesce(<<json_list: $1 | $2>>, [json_extract($1, $2)])

-- term json_numbers: those of these values that are JSON numbers
[one::DOUBLE FOR one IN <<json_values: $1 | $2>>
 IF json_type(one) IN ('BIGINT', 'UBIGINT', 'DOUBLE')]

-- term documents: advertising documents with their day, and old keys filling in
SELECT * REPLACE (coalesce(sku, <<old_key: SKU>>) AS sku,
                  coalesce(order_count, <<old_key: Orders>>) AS order_count,
                  coalesce(orders_money, <<old_key: OrdersMoney>>) AS orders_money,
                  coalesce(money_spent, <<old_key: MoneySpent>>) AS money_spent),
       <<day: stat_date>> AS ad_day
FROM ad_stats

-- term kind_sum: the sum of measure $2 over the documents of kind $1
coalesce(sum(<<loose: $2>>) FILTER (ad_kind = '$1'), 0)

-- term product_days: every catalog product on every report day, with exact advertising figures
WITH ads AS (
    SELECT ad_day, <<clean_id: sku>> AS product_key,
           sum(<<exact: template_spent>>) AS template_spent,
           sum(<<exact: search_spent + cpc_spent>>) AS search_spent,
           trunc(sum(<<exact: template_orders>>)) + trunc(sum(<<exact: template_models>>))
               AS template_qty,
           trunc(sum(<<exact: search_orders>>)) AS search_qty
    FROM <<ads_daily_merge>> GROUP BY ALL
)
SELECT p.*, target_day AS report_day,
       coalesce(template_spent, 0) AS template_spent, coalesce(search_spent, 0) AS search_spent,
       coalesce(template_qty, 0)::BIGINT AS template_qty,
       coalesce(search_qty, 0)::BIGINT AS search_qty
FROM <<product_catalog>> AS p JOIN <<report_days>> ON true
LEFT JOIN ads ON ad_day = target_day AND product_key = <<clean_id: product_id>>
