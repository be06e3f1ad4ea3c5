"""Schemas of the raw feed and the dashboard's input tables.

Monetary amounts are decimals, so sums do not depend on row order. Timestamps are strings without a time zone until a
job parses them. Discounts are percentage points in the raw feed (15.00) and fractions in the dashboard (0.1500).
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(38, 2)
PERCENT_POINTS = DecimalType(5, 2)
TAX_RATE = DecimalType(4, 2)

PRODUCT_STORE_KEY = ["product_id", "store_id"]
SNAPSHOT_KEY = ["snapshot_date", *PRODUCT_STORE_KEY]


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STORES = schema_of(store_id=TEXT, city=TEXT, channel=TEXT, fulfillment_type=TEXT)

CITY_ALIASES = schema_of(spelling=TEXT, city=TEXT)

CAMPAIGN_PLAN = schema_of(
    campaign_id=TEXT,
    start_date=DATE,
    end_date=DATE,
    city=TEXT,
    channel=TEXT,
    category=TEXT,
    discount_pct=PERCENT_POINTS,
    promo_budget_aed=MONEY,
)

PRODUCTS_RAW = schema_of(
    product_id=TEXT,
    category=TEXT,
    brand=TEXT,
    base_price_aed=MONEY,
    unit_cost_aed=MONEY,
    tax_rate=TAX_RATE,
    launch_flag=TEXT,
)

SALES_RAW = schema_of(
    row_id=LONG,
    order_id=TEXT,
    order_time=TEXT,
    product_id=TEXT,
    store_id=TEXT,
    qty=INT,
    selling_price_aed=MONEY,
    discount_pct=PERCENT_POINTS,
    payment_status=TEXT,
    return_flag=INT,
    city_raw=TEXT,
    load_date=DATE,
)

# Columns of ``sales_raw`` that are added during ingestion rather than sent by source systems.
LOADER_COLUMNS = ["row_id", "load_date"]

# Numeric columns of the raw feed that may be null. Cleaning cannot impute any other numeric or date column.
OPTIONAL_VALUE_COLUMNS = {
    "products_raw": ["unit_cost_aed"],
    "sales_raw": ["discount_pct"],
    "inventory_snapshot": ["stock_on_hand"],
}

INVENTORY_SNAPSHOT = schema_of(
    snapshot_date=DATE,
    product_id=TEXT,
    store_id=TEXT,
    stock_on_hand=INT,
    reorder_point=INT,
    lead_time_days=INT,
)

SALES_CSV_LINES = schema_of(folder=TEXT, file_name=TEXT, line_no=LONG, line_text=TEXT)

RAW_TABLES = {
    "stores": STORES,
    "city_aliases": CITY_ALIASES,
    "campaign_plan": CAMPAIGN_PLAN,
    "products_raw": PRODUCTS_RAW,
    "sales_raw": SALES_RAW,
    "inventory_snapshot": INVENTORY_SNAPSHOT,
    "sales_csv_lines": SALES_CSV_LINES,
}

# All dashboard table columns are optional; these schemas define their types when present.
REPORT_PRODUCTS = schema_of(
    product_id=TEXT,
    barcode=TEXT,
    product=TEXT,
    brand=TEXT,
    item=TEXT,
    category=TEXT,
    price_aed=MONEY,
    unit_cost_aed=MONEY,
    tax_rate=TAX_RATE,
    launch_flag=TEXT,
)

REPORT_SALES = schema_of(
    sale_id=TEXT,
    sale_date=TEXT,
    product_id=TEXT,
    store_name=TEXT,
    channel=TEXT,
    quantity=INT,
    unit_price=MONEY,
    price=MONEY,
    revenue_aed=DecimalType(18, 2),
    gross_profit_aed=DecimalType(18, 2),
    discount_pct=DecimalType(7, 4),
)

REPORT_INVENTORY = schema_of(
    product_id=TEXT, store_name=TEXT, category=TEXT, on_hand_units=INT
)

REPORT_TABLES = {
    "report_products": REPORT_PRODUCTS,
    "report_sales": REPORT_SALES,
    "report_inventory": REPORT_INVENTORY,
}
