-- uses: costed_lines
SELECT ingredient_key, n_lines, n_menus, row_number() OVER most_used AS position,
    100 * ((SELECT count(*) FROM costed_lines WHERE has_factor) + sum(n_lines) OVER most_used)
        / (SELECT count(*) FROM costed_lines) AS coverage_pct
FROM (
    SELECT ingredient_key, count(*) AS n_lines, count(DISTINCT menu_id) AS n_menus
    FROM costed_lines
    WHERE NOT has_factor
    GROUP BY ingredient_key
)
WINDOW most_used AS (ORDER BY n_lines DESC, ingredient_key)
