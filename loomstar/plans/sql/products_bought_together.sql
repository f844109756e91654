WITH bought AS (
    SELECT DISTINCT f.customer_id, f.product_id
    FROM f_order f JOIN d_customer USING (customer_id) JOIN d_craftsman USING (craftsman_id) JOIN d_product USING (product_id)
),
everyone AS (SELECT count(DISTINCT customer_id) AS n FROM bought),
buyers AS (SELECT product_id, count(*) AS customers FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id
)
SELECT product_a, product_b, p.customers, a.customers, b.customers,
       CAST(p.customers AS double) * n / (CAST(a.customers AS double) * b.customers)
FROM pairs p JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b CROSS JOIN everyone
WHERE p.customers >= 5 AND p.customers * 1000 >= n
