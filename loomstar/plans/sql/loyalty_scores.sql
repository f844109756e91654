WITH found AS (
    SELECT f.customer_id, max(f.order_created_date) AS last_order, count(*) AS count_order,
           CAST(coalesce(sum(p.product_price), 0) AS decimal(25, 2)) AS customer_money
    FROM f_order f JOIN d_customer USING (customer_id) JOIN d_craftsman USING (craftsman_id) JOIN d_product p USING (product_id)
    GROUP BY f.customer_id
)
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY count_order) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY customer_money) - 1) // count(*) OVER ()
FROM found
