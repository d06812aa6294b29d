-- uses: all_slots
SELECT menu_id, row_no, slot, ingredient, ingredient_key FROM all_slots WHERE slot <= 3 AND ingredient IS NOT NULL
