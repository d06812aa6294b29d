-- uses: costed_lines
SELECT menu_id, row_no, printf('%.2f', sum(line_co2e_kg ORDER BY slot))::DOUBLE AS co2e_kg
FROM costed_lines
GROUP BY menu_id, row_no
