-- uses: dish_results, recipe_lines
WITH members AS (
    SELECT *, count(DISTINCT (menu_id, row_no)) OVER () AS n, count(*) OVER (PARTITION BY name) / n AS share
    FROM (SELECT DISTINCT menu_id, row_no, ingredient_key AS name FROM recipe_lines WHERE ingredient_key <> '')
),
pairs AS (
    SELECT menu_id, row_no, a.n, a.name AS ingredient_a, b.name AS ingredient_b, '' AS ingredient_c,
        a.share * b.share AS expected
    FROM members a JOIN members b USING (menu_id, row_no)
    WHERE a.name < b.name
),
triples AS (
    SELECT menu_id, row_no, c.n, ingredient_a, ingredient_b, c.name, expected * c.share
    FROM pairs JOIN members c USING (menu_id, row_no)
    WHERE ingredient_b < c.name
)
SELECT ingredient_a, ingredient_b, ingredient_c, count(*) AS n_dishes,
    count(*) FILTER (low) AS n_low, count(*) FILTER (high) AS n_high, count(*) / n / expected AS lift
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM triples) JOIN dish_results USING (menu_id, row_no)
GROUP BY ingredient_a, ingredient_b, ingredient_c, n, expected
HAVING count(*) >= 3 AND count(*) * 2000 >= n
