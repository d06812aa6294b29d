-- uses: unique_dishes, all_slots, costed_lines
SELECT menu_id, menu_id IN (SELECT menu_id FROM menus) AS registered,
    (SELECT count(*) FROM unique_dishes WHERE menu_id = m.menu_id) AS n_dishes,
    (SELECT count(*) - count(DISTINCT row_no) FROM dishes WHERE menu_id = m.menu_id) AS n_repeated_rows,
    (SELECT count(*) FROM unique_dishes WHERE menu_id = m.menu_id AND dish_name IS NULL) AS n_nameless,
    (SELECT count(*) FROM unique_dishes WHERE menu_id = m.menu_id AND selling_price IS NULL) AS n_no_price,
    (SELECT count(*) FROM unique_dishes ANTI JOIN costed_lines USING (menu_id, row_no) WHERE menu_id = m.menu_id)
        AS n_no_recipe,
    (SELECT count(ingredient_4 || qty_g_4) FROM unique_dishes WHERE menu_id = m.menu_id) AS n_fourth_slot,
    (SELECT count(*) FROM all_slots WHERE menu_id = m.menu_id AND slot <= 3 AND (ingredient IS NULL) <> (qty_g IS NULL))
        AS n_half_slots,
    (SELECT count(*) FROM costed_lines WHERE menu_id = m.menu_id AND cost_source = 'none') AS n_unpriced,
    (SELECT count(*) FROM costed_lines WHERE menu_id = m.menu_id AND NOT has_factor) AS n_no_factor,
    (SELECT count(*) FROM costed_lines WHERE menu_id = m.menu_id AND qty_g <= 0) AS n_bad_qty
FROM (SELECT menu_id FROM dishes UNION SELECT menu_id FROM menus) AS m
