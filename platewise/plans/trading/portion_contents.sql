-- uses: recipe_lines
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT menu_id, row_no, ingredient_key, qty_g, target, sum(qty_g) OVER (PARTITION BY menu_id, row_no) AS weight
    FROM recipe_lines
    LEFT JOIN (
        SELECT menu_id, nullif(trim(dish_name, $white_space), '') AS ingredient_key, min(row_no) AS target
        FROM dishes
        GROUP BY ALL
    ) USING (menu_id, ingredient_key)
    WHERE qty_g > 0
), reached AS (
    SELECT menu_id, row_no, target FROM lines WHERE target IS NOT NULL
    UNION
    SELECT r.menu_id, r.row_no, l.target
    FROM reached r JOIN lines l ON l.menu_id = r.menu_id AND l.row_no = r.target
    WHERE l.target IS NOT NULL
), preparations AS (
    SELECT menu_id, row_no AS part FROM lines
    EXCEPT
    SELECT menu_id, r.row_no FROM reached r JOIN reached circle USING (menu_id, target) WHERE circle.row_no = target
), linked AS MATERIALIZED (
    SELECT l.*, part FROM lines l LEFT JOIN preparations p ON p.menu_id = l.menu_id AND part = target
), broken_down AS (
    SELECT menu_id, row_no, ingredient_key, qty_g AS grams, part, false AS is_prepared FROM linked
    UNION ALL
    SELECT b.menu_id, b.row_no, l.ingredient_key, grams * qty_g / weight, l.part, true
    FROM broken_down b JOIN linked l ON l.menu_id = b.menu_id AND l.row_no = b.part
)
SELECT menu_id, row_no, ingredient_key, grams, is_prepared FROM broken_down WHERE part IS NULL
