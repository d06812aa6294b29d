-- uses: unique_dishes
SELECT *, trim(ingredient, $white_space) AS ingredient_key
FROM (
    SELECT menu_id, row_no, unnest([1, 2, 3, 4])::BIGINT AS slot,
        unnest([ingredient_1, ingredient_2, ingredient_3, ingredient_4]) AS ingredient,
        unnest([qty_g_1, qty_g_2, qty_g_3, qty_g_4]) AS qty_g,
        unnest([cost_per_g_1, cost_per_g_2, cost_per_g_3, cost_per_g_4]) AS cost_per_g
    FROM unique_dishes
)
