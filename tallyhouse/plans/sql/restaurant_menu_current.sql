-- Items of each restaurant's latest version.
SELECT _id AS restaurant_id, name AS restaurant_name, CAST(pos AS INTEGER) AS pos, item._id AS product_id,
       item.name AS product_name, item.price AS price
FROM (SELECT _id, name, unnest(range(len(menu))) AS pos, unnest(menu) AS item
      FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn FROM restaurant_docs)
      WHERE rn = 1)
