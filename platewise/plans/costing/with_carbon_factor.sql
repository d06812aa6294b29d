-- uses: costed_lines
SELECT menu_id, row_no, slot, ingredient_key, qty_g, has_factor, co2e_per_kg FROM costed_lines
