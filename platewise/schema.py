"""Table schemas and mappings from column names to spreadsheet headers."""

DISH_KEY = ["menu_id", "row_no"]

# The standard analysis reads three recipe slots; sheets may include a fourth.
STANDARD_SLOTS = 3
STORED_SLOTS = 4
SLOT_FIELDS = {"ingredient": "STRING", "qty_g": "DOUBLE", "cost_per_g": "DOUBLE"}


def slot_numbers(num_slots: int) -> range:
    """Return the 1-based recipe slot numbers."""
    return range(1, num_slots + 1)


def dish_columns(num_slots: int) -> dict[str, str]:
    """Map column names to SQL types, in sheet order, for a dish sheet with ``num_slots`` slots."""
    columns = {"dish_name": "STRING", "selling_price": "DOUBLE"}
    for slot in slot_numbers(num_slots):
        columns.update(
            {f"{field}_{slot}": data_type for field, data_type in SLOT_FIELDS.items()}
        )
    return columns


def dish_headers(num_slots: int) -> dict[str, str]:
    """Map column names to spreadsheet headers for a dish sheet with ``num_slots`` slots."""
    headers = {"dish_name": "Dish Name", "selling_price": "Selling Price (€)"}
    for slot in slot_numbers(num_slots):
        headers[f"ingredient_{slot}"] = f"Ingredient {slot}"
        headers[f"qty_g_{slot}"] = f"Qty {slot} (g)"
        headers[f"cost_per_g_{slot}"] = f"Cost per g {slot} (€)"
    return headers


# Price sheet headers.
PRICE_HEADERS = {"ingredient": "Ingredient", "price_per_g": "Price per g (€)"}

# Headers for the six columns that the analysis adds to a dish sheet.
RESULT_HEADERS = {
    "co2e_kg": "Estimated CO₂e (kg)",
    "total_cost": "Total Cost (€)",
    "margin_pct": "Margin (%)",
    "profit": "Profit (€)",
    "co2e_per_profit": "CO₂e per € profit",
    "flag": "Flag",
}
RESULT_COLUMNS = list(RESULT_HEADERS)

_DISH_FIELDS = ", ".join(
    f"{name} {data_type}" for name, data_type in dish_columns(STORED_SLOTS).items()
)

DISHES_SCHEMA = f"menu_id BIGINT, row_no BIGINT, {_DISH_FIELDS}, notes STRING"
MENUS_SCHEMA = (
    "menu_id BIGINT, venue_id BIGINT, file_name STRING, price_list_id BIGINT, "
    "uploaded_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
)
PRICES_SCHEMA = (
    "price_list_id BIGINT, row_no BIGINT, ingredient STRING, price_per_g DOUBLE"
)
PRICE_LISTS_SCHEMA = "price_list_id BIGINT, venue_id BIGINT, uploaded_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
CARBON_FACTORS_SCHEMA = "ingredient STRING, co2e_per_kg DOUBLE"
DISH_SALES_SCHEMA = "menu_id BIGINT, row_no BIGINT, week_start DATE, reported_at TIMESTAMP_NTZ, portions BIGINT"
WORKBOOKS_SCHEMA = (
    "upload_id BIGINT, file_name STRING, uploaded_at TIMESTAMP_NTZ, content BINARY"
)
