-- Listings whose price differs from the product's previous listing.
SELECT product_id, restaurant_id, changed_at, old_price, new_price FROM (
    SELECT product_id, restaurant_id, update_ts AS changed_at, price AS new_price,
           lag(price) OVER (PARTITION BY product_id ORDER BY update_ts, restaurant_id) AS old_price,
           row_number() OVER (PARTITION BY product_id ORDER BY update_ts, restaurant_id) AS n
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY restaurant_id, update_ts, product_id ORDER BY pos) AS ln
                         FROM menu_flat WHERE product_id IS NOT NULL) WHERE ln = 1))
WHERE n > 1 AND new_price IS DISTINCT FROM old_price
