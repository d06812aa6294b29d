-- uses: dish_results, final_sales
WITH RECURSIVE steps AS (
    SELECT menu_id, venue_id,
        lag(menu_id) OVER (PARTITION BY venue_id, file_name ORDER BY uploaded_at, menu_id) AS previous_menu_id
    FROM menus
), sold AS (
    SELECT menu_id, row_no, dish_name, selling_price, total_cost,
        greatest(coalesce(total, 0), 0)::BIGINT AS portions,
        row_number() OVER (PARTITION BY menu_id, dish_name ORDER BY row_no) AS occurrence
    FROM dish_results
    LEFT JOIN (SELECT menu_id, row_no, sum(portions) AS total FROM final_sales GROUP BY ALL) USING (menu_id, row_no)
    WHERE dish_name IS NOT NULL AND menu_id IN (SELECT menu_id FROM dish_sales)
), pairs AS (
    SELECT newer.menu_id, newer.row_no, venue_id, older.selling_price AS old_price, newer.selling_price AS new_price,
        older.portions AS old_portions, newer.portions AS new_portions, newer.total_cost
    FROM steps
    JOIN sold newer USING (menu_id)
    JOIN sold older ON older.menu_id = previous_menu_id
        AND older.dish_name = newer.dish_name AND older.occurrence = newer.occurrence
    WHERE old_price > 0 AND new_price > 0
), controls AS (
    SELECT menu_id, count(*) AS n, sum(old_portions) AS old_total, sum(new_portions) AS new_total
    FROM pairs
    WHERE old_price = new_price
    GROUP BY menu_id
), changes AS MATERIALIZED (
    SELECT *, ln(new_price / old_price) AS x,
        if(old_total > 0 AND new_total > 0, old_portions::DOUBLE * new_total / old_total, NULL) AS expected_portions,
        new_portions * (new_price - total_cost) - expected_portions * (old_price - total_cost) AS gain
    FROM pairs LEFT JOIN controls USING (menu_id)
    WHERE old_price <> new_price
), halving AS (
    -- The sum falls as b = sinh(middle) rises. It has a root only if it takes both signs.
    SELECT venue_id, 0::DOUBLE AS middle, 32::DOUBLE AS stride
    FROM changes
    WHERE expected_portions > 0
    GROUP BY venue_id
    HAVING bool_or(x > 0 OR x * new_portions < 0) AND bool_or(x < 0 OR x * new_portions > 0)
    UNION ALL
    SELECT venue_id,
        middle + stride * sign(sum(x * (new_portions - expected_portions * exp(least(sinh(middle) * x, 600))))),
        stride / 2
    FROM halving JOIN changes USING (venue_id)
    WHERE expected_portions > 0 AND stride > 1e-16
    GROUP BY venue_id, middle, stride
)
SELECT menu_id, row_no, venue_id, old_price, new_price, old_portions, new_portions, coalesce(n, 0) AS n_controls,
    expected_portions, if(abs(gain) < 1e-5, 0, gain) AS profit_gain, if(abs(b) < 1e-5, 0, b) AS venue_elasticity
FROM changes
LEFT JOIN (SELECT venue_id, sinh(arg_min(middle, stride)) AS b FROM halving GROUP BY venue_id) USING (venue_id)
