-- uses: dish_results, final_sales
WITH sold AS (
    SELECT menu_id, row_no, dish_name, profit, total_cost, co2e_kg, cost_cents, profit_cents, co2e_hundredths,
        coalesce(sum(portions), 0)::BIGINT AS portions
    FROM dish_results LEFT JOIN final_sales USING (menu_id, row_no)
    WHERE selling_price > 0 AND menu_id IN (SELECT menu_id FROM dish_sales)
    GROUP BY ALL
), totals AS (
    SELECT menu_id, count(*) AS n, sum(portions) AS t, sum(portions * cost_cents::HUGEINT) AS costs,
        sum(portions * profit_cents::HUGEINT) AS profits, sum(portions * co2e_hundredths::HUGEINT) AS emissions
    FROM sold
    GROUP BY menu_id
    HAVING t > 0
)
SELECT menu_id, row_no, dish_name, profit, portions,
    portions * total_cost AS sold_cost, portions * profit AS sold_profit, portions * co2e_kg AS sold_co2e_kg,
    100 * portions / t AS mix_pct,
    costs / t / 100 AS weighted_cost, profits / t / 100 AS weighted_profit, emissions / t / 100 AS weighted_co2e_kg,
    CASE WHEN t IS NULL THEN NULL
        WHEN 10 * portions * n >= 7 * t THEN if(profit_cents * t >= profits, 'star', 'plowhorse')
        ELSE if(profit_cents * t >= profits, 'puzzle', 'dog')
    END AS category
FROM sold LEFT JOIN totals USING (menu_id)
