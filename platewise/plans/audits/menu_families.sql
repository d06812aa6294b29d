-- uses: menu_overlaps
WITH RECURSIVE links AS MATERIALIZED (SELECT menu_a, menu_b FROM menu_overlaps WHERE 5 * n_shared >= 4 * n_either),
reach (menu_id, other) AS (
    SELECT DISTINCT menu_id, menu_id FROM dishes
    UNION
    SELECT menu_id, menu_b FROM reach JOIN links ON menu_a = other
)
SELECT menu_id, min(other) AS family_id, count(*) AS family_size,
    (SELECT count(*) FROM links WHERE menu_a = menu_id) AS n_links
FROM reach
GROUP BY menu_id
