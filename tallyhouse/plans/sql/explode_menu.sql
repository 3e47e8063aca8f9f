-- One row per menu item of each distinct restaurant version.
SELECT restaurant_id, update_ts, pos, product_id, product_name, price FROM menu_flat
