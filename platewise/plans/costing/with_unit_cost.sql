-- uses: costed_lines
SELECT menu_id, row_no, slot, ingredient_key, qty_g, unit_cost, cost_source FROM costed_lines
