WITH loadable AS (
    SELECT * FROM craft_market_wide_pulls
    WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL AND craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
      AND product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
),
members AS (
    SELECT 'customer' AS dimension, customer_name AS key_name, customer_email AS key_detail, CAST(NULL AS decimal(15, 2)) AS key_price,
           customer_address AS address, customer_birthday AS birthday, NULL AS product_type, pulled_at
    FROM loadable
    UNION ALL
    SELECT 'craftsman' AS dimension, craftsman_name AS key_name, craftsman_email AS key_detail, NULL AS key_price,
           craftsman_address AS address, craftsman_birthday AS birthday, NULL AS product_type, pulled_at
    FROM loadable
    UNION ALL
    SELECT 'product' AS dimension, product_name AS key_name, product_description AS key_detail, product_price AS key_price,
           NULL AS address, NULL AS birthday, product_type AS product_type, pulled_at
    FROM loadable
),
states AS (
    SELECT * FROM members
    QUALIFY row_number() OVER (PARTITION BY dimension, key_name, key_detail, key_price, pulled_at
                               ORDER BY address DESC NULLS LAST, birthday DESC NULLS LAST, product_type DESC NULLS LAST) = 1
),
versions AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY dimension, key_name, key_detail, key_price ORDER BY pulled_at)
    QUALIFY row_number() OVER w = 1 OR lag(address) OVER w IS DISTINCT FROM address
         OR lag(birthday) OVER w IS DISTINCT FROM birthday OR lag(product_type) OVER w IS DISTINCT FROM product_type
)
SELECT dimension, key_name, key_detail, key_price, address, birthday, product_type, pulled_at,
       lead(pulled_at) OVER (PARTITION BY dimension, key_name, key_detail, key_price ORDER BY pulled_at)
FROM versions
