"""Declared schemas of the operational sources and of the warehouse tables.

Every reader in the package passes one of these to ``spark.read.schema`` so no
type is ever inferred. Column names are snake_case; money is ``decimal(19,4)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


# ---------------------------------------------------------------- sources

ORDER_LINES = _schema(
    ("sales_order_detail_id", T.LongType(), True),
    ("sales_order_id", T.LongType(), True),
    ("product_id", T.LongType(), True),
    ("order_qty", T.IntegerType(), True),
    ("unit_price", MONEY, True),
    ("unit_price_discount", MONEY, True),
    ("carrier_tracking_number", T.StringType(), True),
    ("modified_ts", T.TimestampNTZType(), True),
)

ORDER_HEADERS = _schema(
    ("sales_order_id", T.LongType(), True),
    ("sales_order_number", T.StringType(), True),
    ("order_ts", T.TimestampNTZType(), True),
    ("customer_id", T.LongType(), True),
    ("status", T.IntegerType(), True),
    ("online_order", T.BooleanType(), True),
    ("modified_ts", T.TimestampNTZType(), True),
)

ORDER_LINE_UPDATES = _schema(
    ("sales_order_detail_id", T.LongType(), True),
    ("sales_order_number", T.StringType(), True),
    ("order_date", T.DateType(), True),
    ("customer_id", T.LongType(), True),
    ("product_id", T.LongType(), True),
    ("order_qty", T.IntegerType(), True),
    ("unit_price", MONEY, True),
    ("extracted_ts", T.TimestampNTZType(), True),
)

SOURCE_CUSTOMERS = _schema(
    ("customer_id", T.LongType(), True),
    ("full_name", T.StringType(), True),
    ("email_address", T.StringType(), True),
    ("city", T.StringType(), True),
    ("country", T.StringType(), True),
    ("modified_ts", T.TimestampNTZType(), True),
)

SOURCE_PRODUCTS = _schema(
    ("product_id", T.LongType(), True),
    ("product_number", T.StringType(), True),
    ("product_name", T.StringType(), True),
    ("subcategory", T.StringType(), True),
    ("category", T.StringType(), True),
    ("list_price", MONEY, True),
    ("modified_ts", T.TimestampNTZType(), True),
)

# The customer dimension as an earlier load left it; same layout as DIM_CUSTOMER.
CUSTOMER_DIM = _schema(
    ("customer_key", T.LongType(), True),
    ("customer_id", T.LongType(), True),
    ("full_name", T.StringType(), True),
    ("email_address", T.StringType(), True),
    ("city", T.StringType(), True),
    ("country", T.StringType(), True),
    ("created_at", T.TimestampNTZType(), True),
)

PRODUCT_PRICES = _schema(
    ("price_id", T.LongType(), True),
    ("product_id", T.LongType(), True),
    ("list_price", MONEY, True),
    ("valid_from", T.DateType(), True),
)

ORDER_STATUS_EVENTS = _schema(
    ("sales_order_id", T.LongType(), True),
    ("status", T.IntegerType(), True),
    ("changed_ts", T.TimestampNTZType(), True),
)

LINE_WITHDRAWALS = _schema(
    ("sales_order_detail_id", T.LongType(), True),
    ("withdrawn_ts", T.TimestampNTZType(), True),
    ("reason", T.StringType(), True),
)

LOYALTY_CARDS = _schema(
    ("card_id", T.LongType(), True),
    ("holder_name", T.StringType(), True),
    ("city", T.StringType(), True),
    ("issued_ts", T.TimestampNTZType(), True),
)

SHOP_SALES = _schema(
    ("receipt_id", T.LongType(), True),
    ("card_id", T.LongType(), True),
    ("product_id", T.LongType(), True),
    ("quantity", T.IntegerType(), True),
    ("sold_ts", T.TimestampNTZType(), True),
)

#: Sources of the warehouse load.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "order_headers": ORDER_HEADERS,
    "order_line_updates": ORDER_LINE_UPDATES,
    "source_customers": SOURCE_CUSTOMERS,
    "source_products": SOURCE_PRODUCTS,
    "customer_dim": CUSTOMER_DIM,
}

#: Sources that are read beside the warehouse.
OTHER_SCHEMAS: dict[str, T.StructType] = {
    "product_prices": PRODUCT_PRICES,
    "order_status_events": ORDER_STATUS_EVENTS,
    "line_withdrawals": LINE_WITHDRAWALS,
    "loyalty_cards": LOYALTY_CARDS,
    "shop_sales": SHOP_SALES,
}

# ---------------------------------------------------------------- warehouse

DIM_CUSTOMER = CUSTOMER_DIM

DIM_PRODUCT = _schema(
    ("product_key", T.LongType(), True),
    ("product_id", T.LongType(), True),
    ("english_product_name", T.StringType(), True),
    ("product_subcategory", T.StringType(), True),
    ("product_category", T.StringType(), True),
    ("created_at", T.TimestampNTZType(), True),
)

DIM_DATE = _schema(
    ("date_key", T.IntegerType(), False),
    ("full_date", T.DateType(), False),
    ("day_number_of_week", T.ByteType(), False),
    ("day_name_of_week", T.StringType(), False),
    ("day_number_of_month", T.ByteType(), False),
    ("day_number_of_year", T.ShortType(), False),
    ("week_number_of_year", T.ByteType(), False),
    ("month_name", T.StringType(), False),
    ("month_number_of_year", T.ByteType(), False),
    ("quarter", T.ByteType(), False),
    ("year", T.ShortType(), False),
    ("is_weekend", T.BooleanType(), False),
)

# The extract handed from the source join to the checks and lookups.
EXTRACT = _schema(
    ("sales_order_detail_id", T.LongType(), True),
    ("sales_order_number", T.StringType(), True),
    ("order_date", T.DateType(), True),
    ("customer_id", T.LongType(), True),
    ("product_id", T.LongType(), True),
    ("order_qty", T.IntegerType(), True),
    ("unit_price", MONEY, True),
    ("sales_amount", MONEY, True),
)

STAGE = _schema(
    ("source_sales_order_detail_id", T.LongType(), True),
    ("sales_order_number", T.StringType(), True),
    ("order_date", T.DateType(), True),
    ("customer_key", T.LongType(), True),
    ("product_key", T.LongType(), True),
    ("order_qty", T.IntegerType(), True),
    ("unit_price", MONEY, True),
)

FACT_SALES = _schema(
    ("fact_sales_key", T.LongType(), True),
    ("source_sales_order_detail_id", T.LongType(), True),
    ("sales_order_number", T.StringType(), True),
    ("order_date", T.DateType(), True),
    ("date_key", T.IntegerType(), True),
    ("customer_key", T.LongType(), True),
    ("product_key", T.LongType(), True),
    ("order_qty", T.IntegerType(), True),
    ("unit_price", MONEY, True),
    ("sales_amount", MONEY, True),
)

# Sales that the source withdrew after they were loaded, with their signs turned.
SALES_REVERSALS = _schema(
    ("source_sales_order_detail_id", T.LongType(), True),
    ("order_date", T.DateType(), True),
    ("withdrawn_ts", T.TimestampNTZType(), True),
    ("reversal_qty", T.IntegerType(), True),
    ("reversal_amount", MONEY, True),
)

# Reject layouts of the two lookups: delimited text, no header row.
CUSTOMER_REJECTS = _schema(
    ("order_date", T.TimestampNTZType(), True),
    ("product_id", T.LongType(), True),
    ("customer_id", T.LongType(), True),
    ("sales_order_number", T.StringType(), True),
    ("order_qty", T.IntegerType(), True),
    ("unit_price", MONEY, True),
    ("error_code", T.IntegerType(), True),
    ("error_column", T.IntegerType(), True),
)

PRODUCT_REJECTS = _schema(
    ("order_date", T.TimestampNTZType(), True),
    ("product_id", T.LongType(), True),
    ("customer_id", T.LongType(), True),
    ("sales_order_number", T.StringType(), True),
    ("order_qty", T.IntegerType(), True),
    ("unit_price", MONEY, True),
    ("customer_key", T.LongType(), True),
    ("error_code", T.IntegerType(), True),
    ("error_column", T.IntegerType(), True),
)

CONFORM_REJECTS = _schema(
    ("sales_order_detail_id", T.LongType(), True),
    ("error_column", T.StringType(), True),
    ("bad_value", T.StringType(), True),
)

DATE_REJECTS = _schema(
    ("source_sales_order_detail_id", T.LongType(), True),
    ("order_date", T.DateType(), True),
    ("date_key", T.IntegerType(), True),
    ("sales_order_number", T.StringType(), True),
)

MERGE_CHANGES = _schema(
    ("source_sales_order_detail_id", T.LongType(), True),
    ("action", T.StringType(), True),
)

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "fact_sales": FACT_SALES,
    "stage": STAGE,
    "sales_reversals": SALES_REVERSALS,
}

# Column length limits of the warehouse, in Unicode code points.
CUSTOMER_TEXT_LIMITS = {"full_name": 200, "email_address": 200, "city": 100, "country": 100}
PRODUCT_TEXT_LIMITS = {"product_name": 200, "subcategory": 100, "category": 100}
ORDER_NUMBER_LIMIT = 25
# Range of the two-byte quantity type of the extract.
ORDER_QTY_RANGE = (-32768, 32767)
