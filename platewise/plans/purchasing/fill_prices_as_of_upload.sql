-- uses: costed_lines, quotes
SELECT l.menu_id, l.row_no, l.slot, l.ingredient_key, q.price_list_id AS source_list_id, q.price_per_g,
    m.uploaded_at::DATE - q.uploaded_at::DATE AS age_days, l.qty_g * q.price_per_g AS added_cost
FROM costed_lines l
LEFT JOIN menus m ON m.menu_id = l.menu_id
LEFT JOIN quotes q ON q.venue_id = m.venue_id AND q.ingredient = l.ingredient_key AND q.uploaded_at <= m.uploaded_at
WHERE l.cost_source = 'none'
QUALIFY row_number() OVER (PARTITION BY l.menu_id, l.row_no, l.slot ORDER BY q.place DESC) = 1
