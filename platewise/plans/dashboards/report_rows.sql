-- uses: dish_results, plain_flags
SELECT menu_id, row_no, dish_name AS name_text,
    '€' || total_cost::DECIMAL(30, 2) AS cost_text,
    regexp_replace(margin_pct::DECIMAL(30, 2)::VARCHAR, '0$', '') || '%' AS margin_text,
    regexp_replace(co2e_kg::DECIMAL(30, 2)::VARCHAR, '0$', '') || 'kg' AS co2e_text,
    flag_text
FROM dish_results JOIN plain_flags USING (menu_id, row_no)
