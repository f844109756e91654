-- Source orders without their linked craftsman, product or customer row (NULL ids count as missing).
SELECT DISTINCT 'two_table' AS source, o.order_id, 'product' AS missing
FROM craft_market_orders_customers o
WHERE NOT EXISTS (SELECT 1 FROM craft_market_masters_products m WHERE m.product_id = o.product_id AND m.craftsman_id = o.craftsman_id)
UNION
SELECT DISTINCT 'three_table', o.order_id, 'craftsman'
FROM craft_market_orders o
WHERE NOT EXISTS (SELECT 1 FROM craft_market_craftsmans m WHERE m.craftsman_id = o.craftsman_id)
UNION
SELECT DISTINCT 'three_table', o.order_id, 'customer'
FROM craft_market_orders o
WHERE NOT EXISTS (SELECT 1 FROM craft_market_customers c WHERE c.customer_id = o.customer_id)
UNION
SELECT DISTINCT 'external', o.order_id, 'customer'
FROM craft_products_orders o
WHERE NOT EXISTS (SELECT 1 FROM external_customers c WHERE c.customer_id = o.customer_id)
