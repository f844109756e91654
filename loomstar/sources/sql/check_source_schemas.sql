-- Every expected source column, whether the table has it and whether its type is the expected one.
WITH expected(table_name, column_name, column_type) AS (VALUES
    ('craft_market_wide', 'order_id', 'BIGINT'),
    ('craft_market_wide', 'order_created_date', 'DATE'),
    ('craft_market_wide', 'order_completion_date', 'DATE'),
    ('craft_market_wide', 'order_status', 'VARCHAR'),
    ('craft_market_wide', 'craftsman_id', 'BIGINT'),
    ('craft_market_wide', 'craftsman_name', 'VARCHAR'),
    ('craft_market_wide', 'craftsman_address', 'VARCHAR'),
    ('craft_market_wide', 'craftsman_birthday', 'DATE'),
    ('craft_market_wide', 'craftsman_email', 'VARCHAR'),
    ('craft_market_wide', 'product_id', 'BIGINT'),
    ('craft_market_wide', 'product_name', 'VARCHAR'),
    ('craft_market_wide', 'product_description', 'VARCHAR'),
    ('craft_market_wide', 'product_type', 'VARCHAR'),
    ('craft_market_wide', 'product_price', 'DECIMAL(15,2)'),
    ('craft_market_wide', 'customer_id', 'BIGINT'),
    ('craft_market_wide', 'customer_name', 'VARCHAR'),
    ('craft_market_wide', 'customer_address', 'VARCHAR'),
    ('craft_market_wide', 'customer_birthday', 'DATE'),
    ('craft_market_wide', 'customer_email', 'VARCHAR'),
    ('craft_market_masters_products', 'craftsman_id', 'BIGINT'),
    ('craft_market_masters_products', 'craftsman_name', 'VARCHAR'),
    ('craft_market_masters_products', 'craftsman_address', 'VARCHAR'),
    ('craft_market_masters_products', 'craftsman_birthday', 'DATE'),
    ('craft_market_masters_products', 'craftsman_email', 'VARCHAR'),
    ('craft_market_masters_products', 'product_id', 'BIGINT'),
    ('craft_market_masters_products', 'product_name', 'VARCHAR'),
    ('craft_market_masters_products', 'product_description', 'VARCHAR'),
    ('craft_market_masters_products', 'product_type', 'VARCHAR'),
    ('craft_market_masters_products', 'product_price', 'DECIMAL(15,2)'),
    ('craft_market_orders_customers', 'order_id', 'BIGINT'),
    ('craft_market_orders_customers', 'order_created_date', 'DATE'),
    ('craft_market_orders_customers', 'order_completion_date', 'DATE'),
    ('craft_market_orders_customers', 'order_status', 'VARCHAR'),
    ('craft_market_orders_customers', 'customer_id', 'BIGINT'),
    ('craft_market_orders_customers', 'customer_name', 'VARCHAR'),
    ('craft_market_orders_customers', 'customer_address', 'VARCHAR'),
    ('craft_market_orders_customers', 'customer_birthday', 'DATE'),
    ('craft_market_orders_customers', 'customer_email', 'VARCHAR'),
    ('craft_market_orders_customers', 'craftsman_id', 'BIGINT'),
    ('craft_market_orders_customers', 'product_id', 'BIGINT'),
    ('craft_market_orders', 'order_id', 'BIGINT'),
    ('craft_market_orders', 'order_created_date', 'DATE'),
    ('craft_market_orders', 'order_completion_date', 'DATE'),
    ('craft_market_orders', 'order_status', 'VARCHAR'),
    ('craft_market_orders', 'product_id', 'BIGINT'),
    ('craft_market_orders', 'product_name', 'VARCHAR'),
    ('craft_market_orders', 'product_description', 'VARCHAR'),
    ('craft_market_orders', 'product_type', 'VARCHAR'),
    ('craft_market_orders', 'product_price', 'DECIMAL(15,2)'),
    ('craft_market_orders', 'craftsman_id', 'BIGINT'),
    ('craft_market_orders', 'customer_id', 'BIGINT'),
    ('craft_market_craftsmans', 'craftsman_id', 'BIGINT'),
    ('craft_market_craftsmans', 'craftsman_name', 'VARCHAR'),
    ('craft_market_craftsmans', 'craftsman_address', 'VARCHAR'),
    ('craft_market_craftsmans', 'craftsman_birthday', 'DATE'),
    ('craft_market_craftsmans', 'craftsman_email', 'VARCHAR'),
    ('craft_market_customers', 'customer_id', 'BIGINT'),
    ('craft_market_customers', 'customer_name', 'VARCHAR'),
    ('craft_market_customers', 'customer_address', 'VARCHAR'),
    ('craft_market_customers', 'customer_birthday', 'DATE'),
    ('craft_market_customers', 'customer_email', 'VARCHAR'),
    ('craft_products_orders', 'order_id', 'BIGINT'),
    ('craft_products_orders', 'order_created_date', 'DATE'),
    ('craft_products_orders', 'order_completion_date', 'DATE'),
    ('craft_products_orders', 'order_status', 'VARCHAR'),
    ('craft_products_orders', 'craftsman_id', 'BIGINT'),
    ('craft_products_orders', 'craftsman_name', 'VARCHAR'),
    ('craft_products_orders', 'craftsman_address', 'VARCHAR'),
    ('craft_products_orders', 'craftsman_birthday', 'DATE'),
    ('craft_products_orders', 'craftsman_email', 'VARCHAR'),
    ('craft_products_orders', 'product_id', 'BIGINT'),
    ('craft_products_orders', 'product_name', 'VARCHAR'),
    ('craft_products_orders', 'product_description', 'VARCHAR'),
    ('craft_products_orders', 'product_type', 'VARCHAR'),
    ('craft_products_orders', 'product_price', 'DECIMAL(15,2)'),
    ('craft_products_orders', 'customer_id', 'BIGINT'),
    ('external_customers', 'customer_id', 'BIGINT'),
    ('external_customers', 'customer_name', 'VARCHAR'),
    ('external_customers', 'customer_address', 'VARCHAR'),
    ('external_customers', 'customer_birthday', 'DATE'),
    ('external_customers', 'customer_email', 'VARCHAR')
),
actual AS (
    SELECT 'craft_market_wide' AS table_name, column_name, column_type FROM (DESCRIBE SELECT * FROM craft_market_wide)
    UNION ALL SELECT 'craft_market_masters_products' AS table_name, column_name, column_type FROM (DESCRIBE SELECT * FROM craft_market_masters_products)
    UNION ALL SELECT 'craft_market_orders_customers' AS table_name, column_name, column_type FROM (DESCRIBE SELECT * FROM craft_market_orders_customers)
    UNION ALL SELECT 'craft_market_orders' AS table_name, column_name, column_type FROM (DESCRIBE SELECT * FROM craft_market_orders)
    UNION ALL SELECT 'craft_market_craftsmans' AS table_name, column_name, column_type FROM (DESCRIBE SELECT * FROM craft_market_craftsmans)
    UNION ALL SELECT 'craft_market_customers' AS table_name, column_name, column_type FROM (DESCRIBE SELECT * FROM craft_market_customers)
    UNION ALL SELECT 'craft_products_orders' AS table_name, column_name, column_type FROM (DESCRIBE SELECT * FROM craft_products_orders)
    UNION ALL SELECT 'external_customers' AS table_name, column_name, column_type FROM (DESCRIBE SELECT * FROM external_customers)
)
SELECT e.table_name, e.column_name, a.column_name IS NOT NULL AS present, coalesce(a.column_type = e.column_type, FALSE) AS typed
FROM expected e LEFT JOIN actual a ON a.table_name = e.table_name AND a.column_name = e.column_name
