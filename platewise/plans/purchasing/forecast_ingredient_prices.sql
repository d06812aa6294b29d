-- uses: monthly_price_index
WITH trends AS (
    SELECT ingredient, count(*) AS n_months,
        regr_slope(ln(median_price), 12 * year(month_start) + month(month_start)) AS slope,
        regr_intercept(ln(median_price), 12 * year(month_start) + month(month_start)) AS intercept
    FROM monthly_price_index
    GROUP BY ingredient
    HAVING count(*) >= 6
)
SELECT ingredient, month_start, n_months, exp(slope) AS monthly_growth,
    exp(intercept + slope * (12 * year(month_start) + month(month_start))) AS forecast_price
FROM (
    SELECT *, ((SELECT max(month_start) FROM monthly_price_index) + to_months(unnest([1, 2, 3])))::DATE AS month_start
    FROM trends
)
