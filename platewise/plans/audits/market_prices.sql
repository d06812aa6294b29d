-- uses: latest_prices
SELECT ingredient, list(price_per_g ORDER BY price_per_g)[(count(*) + 1) // 2] AS median_price, count(*) AS n_quotes
FROM latest_prices
WHERE price_per_g > 0
GROUP BY ingredient
