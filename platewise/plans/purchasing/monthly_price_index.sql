-- uses: quotes
WITH months AS (
    SELECT ingredient, date_trunc('month', uploaded_at)::DATE AS month_start,
        count(*) AS n_quotes, count(DISTINCT venue_id) AS n_venues,
        list(price_per_g ORDER BY price_per_g)[(count(*) + 1) // 2] AS median_price
    FROM quotes
    GROUP BY ingredient, month_start
)
SELECT m.*,
    100 * m.median_price / first(m.median_price) OVER (PARTITION BY m.ingredient ORDER BY m.month_start) AS index_value,
    m.median_price / earlier.median_price AS month_ratio
FROM months m
LEFT JOIN months earlier ON earlier.ingredient = m.ingredient AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
