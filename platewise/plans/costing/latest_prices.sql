SELECT price_list_id, ingredient, max(row_no) AS row_no,
    last(if(isnan(price_per_g), NULL, price_per_g) ORDER BY row_no) AS price_per_g,
    count(DISTINCT row_no) AS n_entries
FROM prices
WHERE ingredient IS NOT NULL
GROUP BY price_list_id, ingredient
