-- Reporting month of every fact row.
SELECT order_id, strftime(order_created_date, '%Y-%m') AS report_period FROM f_order
