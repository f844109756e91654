WITH counted AS (
    SELECT order_id, pulled_at, order_status, craftsman_id FROM craft_market_wide_pulls
    QUALIFY row_number() OVER (PARTITION BY order_id, pulled_at ORDER BY order_status DESC NULLS LAST,
                               order_completion_date DESC NULLS LAST, craftsman_id DESC NULLS LAST) = 1
),
starts AS (
    SELECT * FROM counted
    WINDOW w AS (PARTITION BY order_id ORDER BY pulled_at)
    QUALIFY row_number() OVER w = 1 OR lag(order_status) OVER w IS DISTINCT FROM order_status
),
stays AS (
    SELECT craftsman_id, order_status, CAST(pulled_at AS date) AS began,
           CAST(lead(pulled_at) OVER (PARTITION BY order_id ORDER BY pulled_at) AS date) AS finished
    FROM starts
)
SELECT craftsman_id, order_status, count(finished), CAST(median(finished - began) AS decimal(10, 1)),
       count(*) - count(finished),
       max((SELECT CAST(max(pulled_at) AS date) FROM craft_market_wide_pulls) - began) FILTER (finished IS NULL)
FROM stays GROUP BY craftsman_id, order_status
