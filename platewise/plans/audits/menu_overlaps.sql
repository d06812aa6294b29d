-- uses: folded_names
WITH names AS (
    SELECT *, count(*) OVER (PARTITION BY menu_id) AS size
    FROM (SELECT DISTINCT menu_id, name_key FROM dishes JOIN folded_names USING (dish_name))
)
SELECT a.menu_id AS menu_a, b.menu_id AS menu_b, count(*) AS n_shared, a.size + b.size - count(*) AS n_either
FROM names a JOIN names b ON a.name_key = b.name_key AND a.menu_id <> b.menu_id
GROUP BY a.menu_id, b.menu_id, a.size, b.size
