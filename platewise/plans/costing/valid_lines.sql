-- uses: recipe_lines
SELECT * EXCLUDE (ingredient_key) FROM recipe_lines
