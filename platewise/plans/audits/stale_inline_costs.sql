-- uses: costed_lines
SELECT menu_id, row_no, slot, ingredient_key, unit_cost AS own_cost, list_price,
    CASE WHEN unit_cost < 0.9e0 * list_price THEN 'under' WHEN unit_cost > 1.1e0 * list_price THEN 'over' END
        AS direction,
    qty_g * (list_price - unit_cost) AS cost_gap
FROM costed_lines
WHERE cost_source = 'own' AND list_price > 0 AND direction IS NOT NULL
