-- uses: all_slots
SELECT menu_id, row_no, slot, ingredient, ingredient_key, qty_g, cost_per_g
FROM all_slots
WHERE slot <= 3 AND ingredient IS NOT NULL AND qty_g IS NOT NULL
