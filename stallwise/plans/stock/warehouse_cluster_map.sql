WITH hubs AS (
    SELECT cluster_id, cluster_name, unnest(logistic_clusters).warehouses AS warehouses,
           generate_subscripts(logistic_clusters, 1) AS hub_no
    FROM clusters
), mentions AS (
    SELECT *, unnest(warehouses).name AS warehouse_name, generate_subscripts(warehouses, 1) AS place
    FROM hubs
)
SELECT replace(upper(trim(regexp_replace(warehouse_name, '[\s\x{A0}]+', ' ', 'g'))), 'Ё', 'Е')
           AS warehouse_key,
       warehouse_name, cluster_name
FROM mentions
WHERE <<filled: warehouse_name>>
QUALIFY row_number() OVER (PARTITION BY warehouse_key ORDER BY cluster_id, hub_no, place) = 1
