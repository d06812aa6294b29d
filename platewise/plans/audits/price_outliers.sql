-- uses: latest_prices, market_prices
SELECT price_list_id, ingredient, row_no, price_per_g, median_price, coalesce(m.n_quotes, 0) AS n_quotes,
    CASE
        WHEN price_per_g <= 0 THEN 'not_positive'
        WHEN m.n_quotes >= 5 AND price_per_g > 5 * median_price THEN 'too_high'
        WHEN m.n_quotes >= 5 AND 5 * price_per_g < median_price THEN 'too_low'
    END AS reason
FROM latest_prices LEFT JOIN market_prices m USING (ingredient)
WHERE reason IS NOT NULL
