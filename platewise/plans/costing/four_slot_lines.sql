-- uses: all_slots, latest_prices
SELECT s.menu_id, s.row_no, s.slot, s.ingredient_key, s.qty_g,
    f.ingredient IS NOT NULL AS has_factor,
    coalesce(f.co2e_per_kg, 0) AS co2e_per_kg,
    p.price_per_g AS list_price,
    coalesce(s.cost_per_g, p.price_per_g) AS unit_cost,
    CASE WHEN s.cost_per_g IS NOT NULL THEN 'own' WHEN list_price IS NOT NULL THEN 'list' ELSE 'none' END
        AS cost_source,
    coalesce(s.qty_g * unit_cost, 0) AS line_cost,
    coalesce(s.qty_g / 1000 * f.co2e_per_kg, 0) AS line_co2e_kg
FROM all_slots s
LEFT JOIN menus m ON m.menu_id = s.menu_id
LEFT JOIN latest_prices p ON p.price_list_id = m.price_list_id AND p.ingredient = s.ingredient_key
LEFT JOIN carbon_factors f ON f.ingredient = s.ingredient_key
WHERE s.ingredient IS NOT NULL AND s.qty_g IS NOT NULL
