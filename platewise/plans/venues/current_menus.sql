SELECT * FROM menus
QUALIFY row_number() OVER (PARTITION BY venue_id, file_name ORDER BY uploaded_at DESC, menu_id DESC) = 1
