"""Fixed schemas of the sale export, the staging tables and the declared column domains.

The export is one flat 50-column table. Text staging keeps every field as a string; typed
staging types the numbers and leaves dates as month/day/year text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 columns of the flat sale export, in file order.
EXPORT_COLUMNS = [
    "id", "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed", "seller_first_name", "seller_last_name", "seller_email",
    "seller_country", "seller_postal_code", "product_name", "product_category",
    "product_price", "product_quantity", "sale_date", "sale_customer_id", "sale_seller_id",
    "sale_product_id", "sale_quantity", "sale_total_price", "store_name", "store_location",
    "store_city", "store_state", "store_country", "store_phone", "store_email", "pet_category",
    "product_weight", "product_color", "product_size", "product_brand", "product_material",
    "product_description", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date", "supplier_name", "supplier_contact", "supplier_email",
    "supplier_phone", "supplier_address", "supplier_city", "supplier_country",
]

# Typed staging: integer and decimal columns; every other column is a string.
INT_COLUMNS = [
    "id", "customer_age", "product_quantity", "sale_customer_id", "sale_seller_id",
    "sale_product_id", "sale_quantity", "product_reviews",
]
DECIMAL_COLUMNS = {
    "product_price": (10, 2),
    "sale_total_price": (10, 2),
    "product_weight": (10, 3),
    "product_rating": (3, 1),
}

# Declared text widths of the staging table; unlisted text columns are varchar(100).
TEXT_WIDTHS = {
    "customer_postal_code": 20, "seller_postal_code": 20, "sale_date": 20,
    "product_release_date": 20, "product_expiry_date": 20,
    "customer_pet_type": 50, "product_color": 50, "product_size": 50,
    "store_phone": 50, "supplier_phone": 50,
    "customer_email": 200, "seller_email": 200, "store_email": 200, "supplier_email": 200,
    "product_name": 200, "store_name": 200, "store_location": 200, "supplier_name": 200,
    "supplier_contact": 200,
    "supplier_address": 300,
}
DEFAULT_TEXT_WIDTH = 100
UNBOUNDED_TEXT = {"product_description"}


def text_staging_schema() -> T.StructType:
    """All 50 export columns as nullable strings."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS])


def column_type(name: str) -> T.DataType:
    """Typed-staging Spark type of one export column."""
    if name in INT_COLUMNS:
        return T.IntegerType()
    if name in DECIMAL_COLUMNS:
        p, s = DECIMAL_COLUMNS[name]
        return T.DecimalType(p, s)
    return T.StringType()


def typed_staging_schema() -> T.StructType:
    """The export columns with numbers typed and dates still text."""
    return T.StructType([T.StructField(c, column_type(c), True) for c in EXPORT_COLUMNS])


def declared_domain(name: str) -> str:
    """Declared SQL domain of a staging column, as text (int, decimal(p,s), varchar(n), text)."""
    if name in INT_COLUMNS:
        return "int"
    if name in DECIMAL_COLUMNS:
        p, s = DECIMAL_COLUMNS[name]
        return f"decimal({p},{s})"
    if name in UNBOUNDED_TEXT:
        return "text"
    return f"varchar({TEXT_WIDTHS.get(name, DEFAULT_TEXT_WIDTH)})"


# Declared schema of the sales fact as a table to append into.
FACT_TABLE_SCHEMA = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("seller_id", T.IntegerType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("store_id", T.IntegerType()),
    T.StructField("supplier_id", T.IntegerType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("total_price", T.DecimalType(10, 2)),
])
