-- uses: latest_prices
SELECT venue_id, ingredient, price_list_id, price_per_g,
    lead(price_list_id) OVER newest AS previous_list_id, lead(price_per_g) OVER newest AS previous_price
FROM latest_prices JOIN price_lists USING (price_list_id)
WINDOW newest AS (PARTITION BY venue_id, ingredient ORDER BY uploaded_at DESC, price_list_id DESC)
QUALIFY row_number() OVER newest = 1
