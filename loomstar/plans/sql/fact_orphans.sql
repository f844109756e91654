-- Fact rows whose dimension id finds no dimension row.
SELECT order_id, 'customer' AS missing FROM f_order f WHERE NOT EXISTS (SELECT 1 FROM d_customer d WHERE d.customer_id = f.customer_id)
UNION ALL
SELECT order_id, 'craftsman' FROM f_order f WHERE NOT EXISTS (SELECT 1 FROM d_craftsman d WHERE d.craftsman_id = f.craftsman_id)
UNION ALL
SELECT order_id, 'product' FROM f_order f WHERE NOT EXISTS (SELECT 1 FROM d_product d WHERE d.product_id = f.product_id)
