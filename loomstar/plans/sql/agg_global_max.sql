-- Latest load time and row count of each star table.
SELECT 'f_order' AS table_name, max(load_dttm) AS max_load_dttm, CAST(count(*) AS BIGINT) AS rows FROM f_order
UNION ALL SELECT 'd_customer', max(load_dttm), CAST(count(*) AS BIGINT) FROM d_customer
UNION ALL SELECT 'd_craftsman', max(load_dttm), CAST(count(*) AS BIGINT) FROM d_craftsman
UNION ALL SELECT 'd_product', max(load_dttm), CAST(count(*) AS BIGINT) FROM d_product
