-- uses: report_rows, key_observations
SELECT menu_id, row_number() OVER (PARTITION BY menu_id ORDER BY part, row_no) AS line_no, kind, text
FROM (
    SELECT menu_id, unnest([1, 2, 3, 4, 6, 7, 8]) AS part, 0 AS row_no,
        unnest(['title', 'date', 'heading', 'header', 'heading', 'observation', 'observation']) AS kind,
        unnest([
            'Dish Analysis Report', 'Date: January 05, 2026', 'Dish Summary',
            'Dish Name|Cost (€)|Margin (%)|CO₂e (kg)|Flags', 'Key Observations', low_text, high_text
        ]) AS text
    FROM key_observations
    UNION ALL
    SELECT menu_id, 5, row_no, 'dish',
        concat(name_text, '|', cost_text, '|', margin_text, '|', co2e_text, '|', flag_text)
    FROM report_rows
)
