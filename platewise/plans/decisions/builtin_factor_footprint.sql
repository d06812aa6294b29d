-- uses: dish_results, recipe_lines
-- The built-in emission factors, in kg CO2e per kg.
WITH builtin (ingredient_key, factor) AS (VALUES
    ('Arborio Rice', 1.8), ('Avocado', 2.2), ('Beef Mince', 27.0), ('Broccoli', 0.6), ('Bun', 1.2), ('Cheese', 13.5),
    ('Chicken Breast', 6.9), ('Chickpeas', 0.9), ('Coconut Milk', 2.9), ('Couscous', 1.7), ('Cucumber', 0.4),
    ('Lettuce', 0.8), ('Mushrooms', 1.2), ('Parmesan', 10.0), ('Pasta', 1.1), ('Quinoa', 1.5), ('Soy Sauce', 3.2),
    ('Tofu', 1.9), ('Tomato', 1.4), ('Tomato Sauce', 2.5), ('Tortilla', 1.0), ('White Fish', 5.5), ('Yogurt', 2.1)
)
SELECT menu_id, row_no, co2e_kg,
    printf('%.2f', coalesce(sum(qty_g / 1000 * factor::DOUBLE ORDER BY slot), 0))::DOUBLE AS builtin_co2e_kg,
    count(factor) AS n_builtin_slots,
    (co2e_kg > 3) <> (builtin_co2e_kg > 3) AS flag_differs
FROM dish_results LEFT JOIN recipe_lines USING (menu_id, row_no) LEFT JOIN builtin USING (ingredient_key)
GROUP BY menu_id, row_no, co2e_kg
