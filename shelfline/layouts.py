"""Input table schemas and CSV column headers."""

TABLE_SCHEMAS = {
    "styles": "style_id bigint, style string, description string, status_finish string",
    "tickets": (
        "sku_id bigint, store_id int, style_id bigint, style string, description string, price decimal(19,2), "
        "typ string, of1 string, of2 string, of6 string, brand string, lookup string, siz string, "
        "attr1 string, attr2 string"
    ),
    "sku_lookups": "sku_id bigint, typ int, lookup string",
    "sku_report": (
        "sku_id bigint, store_id int, of2 string, dept string, typ string, subtyp_1 string, brand string, "
        "style string, description string, price decimal(19,2), of1 string, first_rcvd timestamp_ntz, qoh bigint"
    ),
    "listed_styles": "styleid string",
    "style_keys": "style_key string",
    "barcode_keys": "barcode string",
    "staging_rows": (
        "source_file string, row_num bigint, saved_at timestamp_ntz, product string, search_keywords string, "
        "name string, price string, item_type string, upc string, primary_barcode string, size string, "
        "width string, color string, brand string, pref_vendor string, row_priority string"
    ),
    "staging_lines": "source_file string, line_no bigint, line string",
    "staging_files": "file_id bigint, source_file string, content binary",
}

POS_RELATIONS = ("styles", "tickets", "sku_lookups", "sku_report")
EXTRACT_TABLES = ("tickets", "styles", "sku_lookups")
AUDIT_TABLES = ("sku_report", "styles", "listed_styles")

# Row 1 of a CSV file is the header, so the first record is row 2.
FIRST_DATA_ROW = 2

# Column-to-header mapping for staging files, in file order.
STAGING_HEADERS = {
    "product": "Product",
    "search_keywords": "Search Keywords",
    "name": "Name",
    "price": "Price",
    "item_type": "Item Type",
    "upc": "UPC",
    "primary_barcode": "Primary Barcode",
    "size": "Size",
    "width": "width",
    "color": "Color",
    "brand": "Brand",
    "pref_vendor": "PrefVendor",
    "row_priority": "RowPriority",
}

# Column-to-header mapping for the storefront's import feed, in file order.
FEED_HEADERS = {
    "item": "Item",
    "id": "ID",
    "name": "Name",
    "type": "Type",
    "sku": "SKU",
    "options": "Options",
    "inventory": "Inventory",
    "current_stock": "Current Stock",
    "price": "Price",
    "search_keywords": "Search Keywords",
    "upc_ean": "UPC/EAN",
    "free_shipping": "Free Shipping",
    "fixed_shipping_cost": "Fixed Shipping Cost",
    "weight": "Weight",
    "width": "Width",
    "height": "Height",
    "depth": "Depth",
    "is_visible": "Is Visible",
    "is_featured": "Is Featured",
    "tax_class": "Tax Class",
    "product_condition": "Product Condition",
    "show_product_condition": "Show Product Condition",
    "sort_order": "Sort Order",
}

# Column-to-header mapping for the audit worksheet, in file order.
WORKSHEET_HEADERS = {
    "mkt_group": "MKT GROUP",
    "dept": "Dept.",
    "product_type": "Product Type",
    "subtype_1": "Subtype 1",
    "brand": "Brand",
    "product": "PRODUCT",
    "description": "Description",
    "retail_price": "Retail Price",
    "season": "SEASON",
    "first_rcvd": "First Rcvd",
    "added": "Added",
    "needs_description": "Needs Description",
    "needs_photo": "Needs Photo",
    "notes": "Notes",
}

# Column-to-header mappings for stock and price uploads. Headers match the feed columns they update.
STOCK_UPDATE_HEADERS = {"barcode": "SKU", "current_stock": "Current Stock"}
PRICE_UPDATE_HEADERS = {"sku": "SKU", "new_price": "Price"}
