SELECT DISTINCT
    menu_id, row_no, dish_name, if(isnan(selling_price), NULL, selling_price) AS selling_price,
    ingredient_1,
    if(isnan(qty_g_1), NULL, qty_g_1) AS qty_g_1,
    if(isnan(cost_per_g_1), NULL, cost_per_g_1) AS cost_per_g_1,
    ingredient_2,
    if(isnan(qty_g_2), NULL, qty_g_2) AS qty_g_2,
    if(isnan(cost_per_g_2), NULL, cost_per_g_2) AS cost_per_g_2,
    ingredient_3,
    if(isnan(qty_g_3), NULL, qty_g_3) AS qty_g_3,
    if(isnan(cost_per_g_3), NULL, cost_per_g_3) AS cost_per_g_3,
    ingredient_4,
    if(isnan(qty_g_4), NULL, qty_g_4) AS qty_g_4,
    if(isnan(cost_per_g_4), NULL, cost_per_g_4) AS cost_per_g_4,
    notes
FROM dishes
