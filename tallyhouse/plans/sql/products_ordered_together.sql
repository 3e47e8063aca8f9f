-- Pairs of products in one order, and their lift.
SELECT p.restaurant_key, product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b, r.n AS restaurant_orders,
       CAST(orders_together AS DOUBLE) * r.n / (a.n * b.n) AS lift
FROM (SELECT x.restaurant_key, x.product AS product_a, y.product AS product_b, count(*) AS orders_together
      FROM order_products x JOIN order_products y ON x._id = y._id AND x.product < y.product GROUP BY ALL) p
JOIN (SELECT restaurant_key, product, count(*) AS n FROM order_products GROUP BY ALL) a
     ON a.restaurant_key = p.restaurant_key AND a.product = product_a
JOIN (SELECT restaurant_key, product, count(*) AS n FROM order_products GROUP BY ALL) b
     ON b.restaurant_key = p.restaurant_key AND b.product = product_b
JOIN (SELECT restaurant_key, count(DISTINCT _id) AS n FROM order_products GROUP BY ALL) r ON r.restaurant_key = p.restaurant_key
