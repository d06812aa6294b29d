-- uses: unique_dishes, dish_co2e, dish_cost
SELECT *,
    round_even((selling_price - total_cost) / nullif(selling_price, 0) * 100 * 100, 0) / 100 AS margin_pct,
    round_even((selling_price - total_cost) * 100, 0) / 100 AS profit,
    round_even(co2e_kg / nullif(profit, 0) * 100, 0) / 100 AS co2e_per_profit,
    coalesce(margin_pct < 60 OR (selling_price = 0 AND total_cost > 0), false) AS low,
    co2e_kg > 3 AS high,
    if(low, '⚠️ Low margin  ', '') || if(high, '🌍 High CO₂', '') AS flag,
    round(total_cost * 100)::BIGINT AS cost_cents,
    round(profit * 100)::BIGINT AS profit_cents,
    round(co2e_kg * 100)::BIGINT AS co2e_hundredths
FROM (
    SELECT menu_id, row_no, dish_name, selling_price,
        coalesce(co2e_kg, 0) AS co2e_kg, coalesce(total_cost, 0) AS total_cost
    FROM unique_dishes LEFT JOIN dish_co2e USING (menu_id, row_no) LEFT JOIN dish_cost USING (menu_id, row_no)
)
