-- Menu items breaking a rule.
SELECT restaurant_id, update_ts, pos, violations FROM (
    SELECT restaurant_id, update_ts, pos,
           list_sort(list_filter([
               CASE WHEN price IS NULL THEN 'price_null' END,
               CASE WHEN price < 0 OR price > 999000000.99 THEN 'price_range' END,
               CASE WHEN product_id IS NULL THEN 'product_id_null' END,
               CASE WHEN product_name IS NULL THEN 'product_name_null' END], lambda x: x IS NOT NULL)) AS violations
    FROM menu_flat)
WHERE len(violations) > 0
