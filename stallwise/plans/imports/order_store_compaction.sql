SELECT <<line_hash>> AS row_md5, min(line_id) AS line_id, count(*) AS copies,
       first(status ORDER BY line_id) AS status, first(qty ORDER BY line_id) AS qty,
       last(status ORDER BY line_id) AS last_status
FROM order_lines GROUP BY 1
