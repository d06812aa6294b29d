-- uses: latest_prices
SELECT venue_id, ingredient, price_list_id, uploaded_at, price_per_g,
    row_number() OVER series AS place, lag(price_per_g) OVER series AS price_before
FROM latest_prices JOIN price_lists USING (price_list_id)
WHERE price_per_g > 0
WINDOW series AS (PARTITION BY venue_id, ingredient ORDER BY uploaded_at, price_list_id)
