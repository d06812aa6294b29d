-- uses: unique_dishes, recipe_lines
WITH recipes AS (
    SELECT menu_id, row_no, list((ingredient_key, qty_g) ORDER BY ingredient_key, qty_g) AS recipe
    FROM recipe_lines
    GROUP BY menu_id, row_no
)
SELECT min(d.menu_id) AS menu_id, first(d.row_no ORDER BY d.menu_id, d.row_no) AS row_no, len(recipe) AS n_lines,
    count(*) AS n_dishes, count(DISTINCT d.menu_id) AS n_menus, count(DISTINCT dish_name) AS n_names,
    min(selling_price) AS min_price, max(selling_price) AS max_price
FROM recipes JOIN unique_dishes d USING (menu_id, row_no)
GROUP BY recipe
HAVING count(*) >= 2
