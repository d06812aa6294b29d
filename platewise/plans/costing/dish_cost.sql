-- uses: costed_lines
SELECT menu_id, row_no, printf('%.2f', sum(line_cost ORDER BY slot))::DOUBLE AS total_cost
FROM costed_lines
GROUP BY menu_id, row_no
