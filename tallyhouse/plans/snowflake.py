"""Snowflake warehouse from text staging: twelve dimensions and a sales fact.

Only non-blank values (present and not '') become dimension members; nothing is trimmed or
case-folded, so 'Russia', 'russia' and 'Russia ' are three countries. Generated ids number
the members 1..n by their natural key in byte order. Numbers and dates are parsed strictly:
a non-blank value that is not a number of the declared type or a real month/day/year date
fails the build.

Dependencies run parents first: country, then city, then supplier and store; pet category,
then pet, then customer; category, brand and supplier, then product; date and store, then
the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions import blank_to_null, nonblank, nulls_last_key, parse_mdy_strict, strict_cast
from tallyhouse.operators import number_rows, one_row_per_key
from tallyhouse.schemas import EXPORT_COLUMNS
from tallyhouse.tables import read_table

INT = T.IntegerType()


def _int(c: str) -> Column:
    return strict_cast(c, INT, c)


def _numbered_values(raw: DataFrame, source: str, name: str, id_name: str) -> DataFrame:
    values = raw.select(F.col(source).alias(name)).where(nonblank(name)).distinct()
    return number_rows(values, [F.col(name).asc()], id_name).select(
        F.col(id_name).cast("int").alias(id_name), name
    )


def snow_dim_country(raw: DataFrame) -> DataFrame:
    """Distinct non-blank countries of customers, sellers, stores and suppliers."""
    names = raw.select(F.explode(F.array(
        "customer_country", "seller_country", "store_country", "supplier_country"
    )).alias("country_name")).where(nonblank("country_name")).distinct()
    numbered = number_rows(names, [F.col("country_name").asc()], "country_id")
    return numbered.select(F.col("country_id").cast("int").alias("country_id"), "country_name")


def snow_dim_city(raw: DataFrame, country: DataFrame) -> DataFrame:
    """(city, country) pairs of stores and suppliers with the smallest non-blank store state."""
    pairs = raw.select(F.explode(F.array(
        F.struct(F.col("store_city").alias("city_name"), F.col("store_country").alias("country_name"),
                 F.when(nonblank("store_state"), F.col("store_state")).alias("state")),
        F.struct(F.col("supplier_city").alias("city_name"),
                 F.col("supplier_country").alias("country_name"),
                 F.lit(None).cast("string").alias("state")),
    )).alias("p")).select("p.*").where(nonblank("city_name") & nonblank("country_name"))
    cities = pairs.groupBy("city_name", "country_name").agg(F.min("state").alias("state"))
    linked = cities.join(country, "country_name", "inner")
    numbered = number_rows(linked, [F.col("city_name").asc(), F.col("country_name").asc()], "city_id")
    return numbered.select(
        F.col("city_id").cast("int").alias("city_id"), "city_name", "state", "country_id"
    )


def snow_dim_pet_category(raw: DataFrame) -> DataFrame:
    """Distinct non-blank pet categories."""
    return _numbered_values(raw, "pet_category", "category_name", "pet_category_id")


def snow_dim_product_category(raw: DataFrame) -> DataFrame:
    """Distinct non-blank product categories ('Food' and 'FOOD' are two)."""
    return _numbered_values(raw, "product_category", "category_name", "category_id")


def snow_dim_brand(raw: DataFrame) -> DataFrame:
    """Distinct non-blank product brands."""
    return _numbered_values(raw, "product_brand", "brand_name", "brand_id")


def _city_lookup(city: DataFrame, country: DataFrame) -> DataFrame:
    return city.join(country, "country_id", "inner").select("city_id", "city_name", "country_name")


def _survivors(raw: DataFrame, key: Column, tie_columns: Sequence[str]) -> DataFrame:
    keyed = raw.withColumn("__key", key).withColumn("__id", _int("id"))
    return one_row_per_key(keyed, ["__key"], nulls_last_key(["__id", *tie_columns]))


def _with_city(df: DataFrame, city_col: str, country_col: str, cities: DataFrame) -> DataFrame:
    return df.join(
        cities, (df[city_col] == cities["city_name"]) & (df[country_col] == cities["country_name"]),
        "left",
    )


def snow_dim_supplier(raw: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """One row per non-blank supplier name with its survivor's contacts and city."""
    ties = ["supplier_contact", "supplier_email", "supplier_phone", "supplier_address",
            "supplier_city", "supplier_country"]
    rows = raw.where(nonblank("supplier_name")).select("id", "supplier_name", *ties)
    survivors = _survivors(rows, F.col("supplier_name"), ties)
    linked = _with_city(survivors, "supplier_city", "supplier_country", _city_lookup(city, country))
    numbered = number_rows(linked, [F.col("supplier_name").asc()], "supplier_id")
    return numbered.select(
        F.col("supplier_id").cast("int").alias("supplier_id"),
        F.col("supplier_name").alias("name"),
        F.col("supplier_contact").alias("contact"),
        F.col("supplier_email").alias("email"),
        F.col("supplier_phone").alias("phone"),
        F.col("supplier_address").alias("address"),
        "city_id",
    )


def snow_dim_pet(raw: DataFrame, pet_category: DataFrame) -> DataFrame:
    """Distinct (name, type, breed, category) pets with a non-blank name and category."""
    rows = raw.where(nonblank("customer_pet_name") & nonblank("pet_category")).select(
        F.col("customer_pet_name").alias("pet_name"),
        F.col("customer_pet_type").alias("pet_type"),
        F.col("customer_pet_breed").alias("pet_breed"),
        F.col("pet_category").alias("category_name"),
    )
    pets = rows.join(pet_category, "category_name", "inner").select(
        "pet_name", "pet_type", "pet_breed", "pet_category_id"
    ).distinct()
    order = [F.col(c).asc_nulls_first() for c in ["pet_name", "pet_type", "pet_breed", "pet_category_id"]]
    numbered = number_rows(pets, order, "pet_id")
    return numbered.select(
        F.col("pet_id").cast("int").alias("pet_id"), "pet_name", "pet_type", "pet_breed", "pet_category_id"
    )


def snow_dim_date(raw: DataFrame) -> DataFrame:
    """Distinct observed sale dates with day, month, year, quarter and weekday (Sunday 0)."""
    days = raw.where(nonblank("sale_date")).select(
        parse_mdy_strict("sale_date", "sale_date").alias("full_date")
    ).distinct()
    numbered = number_rows(days, [F.col("full_date").asc()], "date_id")
    d = F.col("full_date")
    return numbered.select(
        F.col("date_id").cast("int").alias("date_id"), d,
        F.dayofmonth(d).cast("smallint").alias("day"),
        F.month(d).cast("smallint").alias("month"),
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        (F.dayofweek(d) - 1).cast("smallint").alias("day_of_week"),
    )


CUSTOMER_TIES = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed", "pet_category",
]


def snow_dim_customer(
    raw: DataFrame, country: DataFrame, pet_category: DataFrame, pet: DataFrame
) -> DataFrame:
    """One row per non-blank customer id (read as an integer) with country and pet links.

    The pet link needs name, type, breed and category to match with plain equality, so a
    NULL part leaves the customer without a pet even when the pet row exists.
    """
    rows = raw.where(nonblank("sale_customer_id")).select("id", "sale_customer_id", *CUSTOMER_TIES)
    survivors = _survivors(rows, _int("sale_customer_id"), CUSTOMER_TIES)
    with_country = survivors.join(
        country.withColumnRenamed("country_name", "customer_country"), "customer_country", "left"
    )
    with_category = with_country.join(
        pet_category.withColumnRenamed("category_name", "pet_category"), "pet_category", "left"
    )
    p = pet.alias("p")
    c = with_category.alias("c")
    linked = c.join(
        p,
        (F.col("c.customer_pet_name") == F.col("p.pet_name"))
        & (F.col("c.customer_pet_type") == F.col("p.pet_type"))
        & (F.col("c.customer_pet_breed") == F.col("p.pet_breed"))
        & (F.col("c.pet_category_id") == F.col("p.pet_category_id")),
        "left",
    )
    return linked.select(
        F.col("c.__key").alias("customer_id"),
        F.col("c.customer_first_name").alias("first_name"),
        F.col("c.customer_last_name").alias("last_name"),
        strict_cast("c.customer_age", T.ShortType(), "customer_age").alias("age"),
        F.col("c.customer_email").alias("email"),
        blank_to_null("c.customer_postal_code").alias("postal_code"),
        F.col("c.country_id").alias("country_id"),
        F.col("p.pet_id").alias("pet_id"),
    )


SELLER_TIES = ["seller_first_name", "seller_last_name", "seller_email", "seller_country",
               "seller_postal_code"]


def snow_dim_seller(raw: DataFrame, country: DataFrame) -> DataFrame:
    """One row per non-blank seller id (read as an integer) with a country link."""
    rows = raw.where(nonblank("sale_seller_id")).select("id", "sale_seller_id", *SELLER_TIES)
    survivors = _survivors(rows, _int("sale_seller_id"), SELLER_TIES)
    linked = survivors.join(
        country.withColumnRenamed("country_name", "seller_country"), "seller_country", "left"
    )
    return linked.select(
        F.col("__key").alias("seller_id"),
        F.col("seller_first_name").alias("first_name"),
        F.col("seller_last_name").alias("last_name"),
        F.col("seller_email").alias("email"),
        blank_to_null("seller_postal_code").alias("postal_code"),
        "country_id",
    )


# Product columns, pet category and supplier name, in file order.
PRODUCT_TIES = [c for c in EXPORT_COLUMNS if c.startswith("product_") or c in ("pet_category", "supplier_name")]


def snow_dim_product(
    raw: DataFrame, category: DataFrame, brand: DataFrame, supplier: DataFrame
) -> DataFrame:
    """One row per non-blank product id with typed numbers and dates and its links."""
    rows = raw.where(nonblank("sale_product_id")).select("id", "sale_product_id", *PRODUCT_TIES)
    survivors = _survivors(rows, _int("sale_product_id"), PRODUCT_TIES)
    linked = (
        survivors
        .join(category.withColumnRenamed("category_name", "product_category"), "product_category", "left")
        .join(brand.withColumnRenamed("brand_name", "product_brand"), "product_brand", "left")
        .join(
            supplier.select(F.col("name").alias("supplier_name"), "supplier_id"), "supplier_name", "left"
        )
    )
    weight = strict_cast("product_weight", T.DecimalType(38, 18), "product_weight")
    return linked.select(
        F.col("__key").alias("product_id"),
        F.col("product_name").alias("name"),
        strict_cast("product_price", T.DecimalType(10, 2), "product_price").alias("price"),
        strict_cast("product_quantity", INT, "product_quantity").alias("stock_quantity"),
        weight.cast(T.DecimalType(10, 2)).alias("weight"),
        F.col("product_color").alias("color"),
        F.col("product_size").alias("size"),
        F.col("product_material").alias("material"),
        F.col("product_description").alias("description"),
        strict_cast("product_rating", T.DecimalType(3, 1), "product_rating").alias("rating"),
        strict_cast("product_reviews", INT, "product_reviews").alias("reviews"),
        parse_mdy_strict("product_release_date", "product_release_date").alias("release_date"),
        parse_mdy_strict("product_expiry_date", "product_expiry_date").alias("expiry_date"),
        "category_id", "brand_id", "supplier_id",
    )


STORE_TIES = ["store_location", "store_city", "store_state", "store_country", "store_phone", "store_email"]


def snow_dim_store(raw: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """One row per non-blank store name; a name used in several cities keeps one city."""
    rows = raw.where(nonblank("store_name")).select("id", "store_name", *STORE_TIES)
    survivors = _survivors(rows, F.col("store_name"), STORE_TIES)
    linked = _with_city(survivors, "store_city", "store_country", _city_lookup(city, country))
    numbered = number_rows(linked, [F.col("store_name").asc()], "store_id")
    return numbered.select(
        F.col("store_id").cast("int").alias("store_id"),
        F.col("store_name").alias("name"),
        F.col("store_location").alias("location"),
        F.col("store_phone").alias("phone"),
        F.col("store_email").alias("email"),
        "city_id",
    )


FACT_SOURCES = ["sale_customer_id", "sale_seller_id", "sale_product_id", "sale_date", "sale_quantity",
                "sale_total_price", "store_name"]


# The first columns of the order of sales. Few sales with the same values here differ in later columns.
FACT_LEADING = 5
# Marks of such sales: one bit each, in this many numbers of 64 bits.
MARK_WORDS = 1 << 20


def _hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash of the values, which also depends on the places of NULLs."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def _without_idle_columns(rows: DataFrame, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``rows`` with NULL in the columns that can't change their place in ``order``, except ``keep``.

    Rows that agree in the leading columns need the later ones only if they differ there, which their
    hashes tell. Such rows are marked by a bit for their leading values. Rows that share a bit by chance
    only keep columns they could do without, so the marks can have a fixed size.
    """
    leading, later = order[:FACT_LEADING], order[FACT_LEADING:]
    word = F.pmod("__value", F.lit(MARK_WORDS)).alias("__word")
    bit = F.shiftrightunsigned("__value", 58).cast("int").alias("__bit")
    hashed = rows.select(_hash(leading).alias("__value"), _hash(later).alias("later"))
    differing = hashed.groupBy("__value").agg(F.min("later").alias("least"), F.max("later").alias("most"))
    marks = differing.where("least != most").select(word, bit).groupBy("__word").agg(
        F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits"))
    marked = rows.withColumn("__value", _hash(leading)).select("*", word, bit).join(
        F.broadcast(marks), "__word", "left")
    needed = F.getbit(F.coalesce("__bits", F.lit(0)), F.col("__bit")) == 1
    idle = {c: F.when(needed, F.col(c)) for c in later if c not in keep}
    return marked.withColumns(idle).drop("__value", "__word", "__bit", "__bits")


def snow_fact_sales(raw: DataFrame, date: DataFrame, store: DataFrame) -> DataFrame:
    """One row per sale with customer, seller, product and date present; repeats kept.

    ``sale_id`` numbers the rows by the integer ``id`` (blanks last) and then the other
    columns in file order, NULLs last. Identical records are told apart by a scan-order tag
    only so that a heavily repeated record still spreads over several sort ranges. Columns that
    can't change a row's place are left out of the sort.
    """
    rows = raw.where(
        nonblank("sale_customer_id") & nonblank("sale_seller_id")
        & nonblank("sale_product_id") & nonblank("sale_date")
    )
    others = [c for c in EXPORT_COLUMNS if c != "id"]
    tagged = rows.select(
        _int("id").alias("__id"), *others, F.monotonically_increasing_id().alias("__tie")
    )
    order = nulls_last_key(["__id", *others]) + [F.col("__tie").asc()]
    sortable = _without_idle_columns(tagged, ["__id", *others], FACT_SOURCES)
    numbered = number_rows(sortable, order, "sale_id", FACT_SOURCES)
    dated = numbered.withColumn("full_date", parse_mdy_strict("sale_date", "sale_date")).join(
        date.select("date_id", "full_date"), "full_date", "inner"
    )
    with_store = dated.join(
        store.select(F.col("name").alias("store_name"), "store_id"), "store_name", "left"
    )
    return with_store.select(
        F.col("sale_id").cast("bigint").alias("sale_id"),
        "date_id",
        _int("sale_customer_id").alias("customer_id"),
        _int("sale_seller_id").alias("seller_id"),
        _int("sale_product_id").alias("product_id"),
        "store_id",
        _int("sale_quantity").alias("quantity"),
        strict_cast("sale_total_price", T.DecimalType(10, 2), "sale_total_price").alias("total_price"),
    )


# Export columns that hold numbers or dates, with the types they must fit.
NUMBERS = {
    "id": INT, "customer_age": T.ShortType(), "product_price": T.DecimalType(10, 2), "product_quantity": INT,
    "sale_customer_id": INT, "sale_seller_id": INT, "sale_product_id": INT, "sale_quantity": INT,
    "sale_total_price": T.DecimalType(10, 2), "product_weight": T.DecimalType(38, 18),
    "product_rating": T.DecimalType(3, 1), "product_reviews": INT,
}
DATES = ["sale_date", "product_release_date", "product_expiry_date"]


def require_wellformed(raw: DataFrame) -> None:
    """Fail if any record has a non-blank number or date that can't be read.

    All records are judged, also those that no dimension keeps, in one pass over these columns.
    """
    values = [strict_cast(c, dtype, c) for c, dtype in NUMBERS.items()]
    raw.agg(*map(F.count, values + [parse_mdy_strict(c, c) for c in DATES])).collect()


SNOWFLAKE_TABLES = [
    "dim_country", "dim_city", "dim_pet_category", "dim_pet", "dim_product_category",
    "dim_brand", "dim_supplier", "dim_date", "dim_customer", "dim_seller", "dim_product",
    "dim_store", "fact_sales",
]

# (table, primary key, NOT NULL columns, natural unique key)
SNOWFLAKE_CONSTRAINTS = {
    "dim_country": ("country_id", ["country_name"], ["country_name"]),
    "dim_city": ("city_id", ["city_name", "country_id"], None),
    "dim_pet_category": ("pet_category_id", ["category_name"], ["category_name"]),
    "dim_pet": ("pet_id", [], None),
    "dim_product_category": ("category_id", ["category_name"], ["category_name"]),
    "dim_brand": ("brand_id", ["brand_name"], ["brand_name"]),
    "dim_supplier": ("supplier_id", ["name"], None),
    "dim_date": ("date_id", ["full_date", "day", "month", "year", "quarter", "day_of_week"], ["full_date"]),
    "dim_customer": ("customer_id", [], None),
    "dim_seller": ("seller_id", [], None),
    "dim_product": ("product_id", [], None),
    "dim_store": ("store_id", ["name"], None),
    "fact_sales": ("sale_id", ["date_id", "customer_id", "seller_id", "product_id", "quantity",
                               "total_price"], None),
}

# (child table, column, parent table, parent key)
SNOWFLAKE_REFERENCES = [
    ("dim_city", "country_id", "dim_country", "country_id"),
    ("dim_pet", "pet_category_id", "dim_pet_category", "pet_category_id"),
    ("dim_supplier", "city_id", "dim_city", "city_id"),
    ("dim_customer", "country_id", "dim_country", "country_id"),
    ("dim_customer", "pet_id", "dim_pet", "pet_id"),
    ("dim_seller", "country_id", "dim_country", "country_id"),
    ("dim_product", "category_id", "dim_product_category", "category_id"),
    ("dim_product", "brand_id", "dim_brand", "brand_id"),
    ("dim_product", "supplier_id", "dim_supplier", "supplier_id"),
    ("dim_store", "city_id", "dim_city", "city_id"),
    ("fact_sales", "date_id", "dim_date", "date_id"),
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales", "seller_id", "dim_seller", "seller_id"),
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales", "store_id", "dim_store", "store_id"),
]


def snowflake_constraint_report(
    tables: dict[str, DataFrame], only: Sequence[str] | None = None
) -> DataFrame:
    """Violations of every declared key, NOT NULL, unique name and reference of the model.

    ``only`` limits the report to those tables and the references among them.
    """
    from tallyhouse.plans import checks

    names = set(only or SNOWFLAKE_TABLES)
    parts = []
    for name, (pk, required, natural) in SNOWFLAKE_CONSTRAINTS.items():
        if name not in names:
            continue
        df = tables[name]
        parts.append(checks.key_and_null_violations(df, name, pk, required))
        if natural:
            parts.append(checks.unique_violations(df, natural).select(
                F.lit(name).alias("table_name"), F.lit(f"unique({','.join(natural)})").alias("rule"),
                "violations"))
    for child, col, parent, key in SNOWFLAKE_REFERENCES:
        if child not in names or parent not in names:
            continue
        parts.append(checks.foreign_key_violations(tables[child], col, tables[parent], key).select(
            F.lit(child).alias("table_name"), F.lit(f"references({col}->{parent})").alias("rule"),
            "violations"))
    return checks._union(parts)


def write_snowflake(
    spark: SparkSession, raw: DataFrame, out_dir: str, counts: dict[str, int] | None = None
) -> dict[str, DataFrame]:
    """Write the 13 snowflake tables from text staging under ``out_dir``, parents first.

    Each table is written before its children read it; a rerun replaces every table.
    Returns the stored tables by name; ``counts``, when given, receives the rows written.
    """
    from tallyhouse.tables import write_counted

    root = out_dir.rstrip("/")
    written = counts if counts is not None else {}

    def put(name: str, df: DataFrame) -> DataFrame:
        written[name] = write_counted(df, f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    t: dict[str, DataFrame] = {}
    t["dim_country"] = put("dim_country", snow_dim_country(raw))
    t["dim_city"] = put("dim_city", snow_dim_city(raw, t["dim_country"]))
    t["dim_pet_category"] = put("dim_pet_category", snow_dim_pet_category(raw))
    t["dim_pet"] = put("dim_pet", snow_dim_pet(raw, t["dim_pet_category"]))
    t["dim_product_category"] = put("dim_product_category", snow_dim_product_category(raw))
    t["dim_brand"] = put("dim_brand", snow_dim_brand(raw))
    t["dim_supplier"] = put("dim_supplier", snow_dim_supplier(raw, t["dim_city"], t["dim_country"]))
    t["dim_date"] = put("dim_date", snow_dim_date(raw))
    t["dim_customer"] = put("dim_customer", snow_dim_customer(
        raw, t["dim_country"], t["dim_pet_category"], t["dim_pet"]))
    t["dim_seller"] = put("dim_seller", snow_dim_seller(raw, t["dim_country"]))
    t["dim_product"] = put("dim_product", snow_dim_product(
        raw, t["dim_product_category"], t["dim_brand"], t["dim_supplier"]))
    t["dim_store"] = put("dim_store", snow_dim_store(raw, t["dim_city"], t["dim_country"]))
    t["fact_sales"] = put("fact_sales", snow_fact_sales(raw, t["dim_date"], t["dim_store"]))
    return t


def build_snowflake(
    spark: SparkSession, csv_paths: str | Sequence[str], out_dir: str, strict: bool = True
) -> DataFrame:
    """Load export CSV files into text staging and write the 13 snowflake tables.

    Text staging is landed once as Parquet so that every table reads only its own columns.
    The build fails on any malformed number or date and, with ``strict``, when a declared
    constraint is violated. Everything is built and checked in a new folder under the
    checkpoint folder; only then do the tables replace those in ``out_dir``, so a failed build
    leaves the earlier tables as they were. Returns one row per table with its row count.
    """
    from tallyhouse.plans import checks
    from tallyhouse.session import fresh_folder
    from tallyhouse.sources.csv import read_text_staging

    draft = fresh_folder(spark, "snowflake-draft")
    read_text_staging(spark, csv_paths).write.parquet(f"{draft}/staging_text")
    raw = spark.read.parquet(f"{draft}/staging_text")
    require_wellformed(raw)
    counts: dict[str, int] = {}
    tables = write_snowflake(spark, raw, draft, counts)
    if strict:
        checks.enforce(snowflake_constraint_report(tables), "snowflake constraints")
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
    return spark.createDataFrame(
        [(n, counts[n]) for n in SNOWFLAKE_TABLES], "table_name string, row_count bigint"
    )


# Jobs over a warehouse folder holding ``pet_sale_csv`` as text staging.

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pet_sale_csv")


def snow_dim_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return snow_dim_country(_raw(spark, folder))


def snow_dim_city_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return snow_dim_city(raw, snow_dim_country(raw))


def snow_dim_pet_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return snow_dim_pet_category(_raw(spark, folder))


def snow_dim_product_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return snow_dim_product_category(_raw(spark, folder))


def snow_dim_brand_job(spark: SparkSession, folder: str) -> DataFrame:
    return snow_dim_brand(_raw(spark, folder))


def snow_dim_supplier_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    country = snow_dim_country(raw)
    return snow_dim_supplier(raw, snow_dim_city(raw, country), country)


def snow_dim_pet_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return snow_dim_pet(raw, snow_dim_pet_category(raw))


def snow_dim_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return snow_dim_date(_raw(spark, folder))


def snow_dim_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    category = snow_dim_pet_category(raw)
    return snow_dim_customer(raw, snow_dim_country(raw), category, snow_dim_pet(raw, category))


def snow_dim_seller_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return snow_dim_seller(raw, snow_dim_country(raw))


def snow_dim_product_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    country = snow_dim_country(raw)
    supplier = snow_dim_supplier(raw, snow_dim_city(raw, country), country)
    return snow_dim_product(raw, snow_dim_product_category(raw), snow_dim_brand(raw), supplier)


def snow_dim_store_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    country = snow_dim_country(raw)
    return snow_dim_store(raw, snow_dim_city(raw, country), country)


def snowflake_constraints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Constraint violations of the snowflake built from the folder's text staging."""
    from tallyhouse.session import fresh_folder

    tables = write_snowflake(spark, _raw(spark, folder), fresh_folder(spark, "snowflake"))
    return snowflake_constraint_report(tables)


def snow_fact_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    country = snow_dim_country(raw)
    store = snow_dim_store(raw, snow_dim_city(raw, country), country)
    return snow_fact_sales(raw, snow_dim_date(raw), store)


# DuckDB statements of the same tables over ``pet_sale_csv``.

def _nb(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


def _values_sql(source: str, name: str, id_name: str) -> str:
    return (f"SELECT (row_number() OVER (ORDER BY {name}))::INTEGER AS {id_name}, {name} FROM "
            f"(SELECT DISTINCT {source} AS {name} FROM pet_sale_csv WHERE {_nb(source)})")


SNOW_DIM_COUNTRY_SQL = f"""
SELECT (row_number() OVER (ORDER BY country_name))::INTEGER AS country_id, country_name FROM (
  SELECT customer_country AS country_name FROM pet_sale_csv WHERE {_nb('customer_country')}
  UNION SELECT seller_country FROM pet_sale_csv WHERE {_nb('seller_country')}
  UNION SELECT store_country FROM pet_sale_csv WHERE {_nb('store_country')}
  UNION SELECT supplier_country FROM pet_sale_csv WHERE {_nb('supplier_country')})"""

SNOW_DIM_PET_CATEGORY_SQL = _values_sql("pet_category", "category_name", "pet_category_id")
SNOW_DIM_PRODUCT_CATEGORY_SQL = _values_sql("product_category", "category_name", "category_id")
SNOW_DIM_BRAND_SQL = _values_sql("product_brand", "brand_name", "brand_id")

SNOW_DIM_CITY_SQL = f"""
WITH country AS ({SNOW_DIM_COUNTRY_SQL}),
pairs AS (
  SELECT store_city AS city_name, store_country AS country_name,
         CASE WHEN {_nb('store_state')} THEN store_state END AS state
  FROM pet_sale_csv WHERE {_nb('store_city')} AND {_nb('store_country')}
  UNION ALL
  SELECT supplier_city, supplier_country, NULL FROM pet_sale_csv
  WHERE {_nb('supplier_city')} AND {_nb('supplier_country')}),
cities AS (SELECT city_name, country_name, min(state) AS state FROM pairs GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY city_name, c.country_name))::INTEGER AS city_id, city_name, state,
       country_id
FROM cities c JOIN country USING (country_name)"""

_CITY_NAMES = f"""(SELECT city_id, city_name, country_name FROM ({SNOW_DIM_CITY_SQL}) JOIN
  ({SNOW_DIM_COUNTRY_SQL}) USING (country_id))"""


def _survivor_sql(where: str, key: str, ties: list[str]) -> str:
    order = ", ".join(["TRY_CAST(id AS INTEGER) NULLS LAST"] + [f"{t} NULLS LAST" for t in ties])
    return (f"(SELECT * FROM (SELECT *, {key} AS k, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY {order}) AS rn FROM pet_sale_csv WHERE {where}) WHERE rn = 1)")


SNOW_DIM_SUPPLIER_SQL = f"""
SELECT (row_number() OVER (ORDER BY s.supplier_name))::INTEGER AS supplier_id, s.supplier_name AS name,
       supplier_contact AS contact, supplier_email AS email, supplier_phone AS phone,
       supplier_address AS address, c.city_id
FROM {_survivor_sql(_nb('supplier_name'), 'supplier_name',
                    ['supplier_contact', 'supplier_email', 'supplier_phone', 'supplier_address',
                     'supplier_city', 'supplier_country'])} s
LEFT JOIN {_CITY_NAMES} c ON s.supplier_city = c.city_name AND s.supplier_country = c.country_name"""

SNOW_DIM_PET_SQL = f"""
SELECT (row_number() OVER (ORDER BY pet_name NULLS FIRST, pet_type NULLS FIRST, pet_breed NULLS FIRST,
        pet_category_id NULLS FIRST))::INTEGER AS pet_id, pet_name, pet_type, pet_breed, pet_category_id
FROM (SELECT DISTINCT customer_pet_name AS pet_name, customer_pet_type AS pet_type,
        customer_pet_breed AS pet_breed, pc.pet_category_id
      FROM pet_sale_csv r JOIN ({SNOW_DIM_PET_CATEGORY_SQL}) pc ON r.pet_category = pc.category_name
      WHERE {_nb('customer_pet_name')})"""

_DATE_SQL = "strptime(sale_date, '%m/%d/%Y')::DATE"

SNOW_DIM_DATE_SQL = f"""
SELECT (row_number() OVER (ORDER BY d))::INTEGER AS date_id, d AS full_date,
       day(d)::SMALLINT AS day, month(d)::SMALLINT AS month, year(d)::SMALLINT AS year,
       quarter(d)::SMALLINT AS quarter, dayofweek(d)::SMALLINT AS day_of_week
FROM (SELECT DISTINCT {_DATE_SQL} AS d FROM pet_sale_csv WHERE {_nb('sale_date')})"""

SNOW_DIM_CUSTOMER_SQL = f"""
SELECT CAST(s.sale_customer_id AS INTEGER) AS customer_id, customer_first_name AS first_name,
       customer_last_name AS last_name, CAST(nullif(customer_age, '') AS SMALLINT) AS age,
       customer_email AS email, nullif(customer_postal_code, '') AS postal_code, co.country_id,
       p.pet_id
FROM {_survivor_sql(_nb('sale_customer_id'), 'CAST(sale_customer_id AS INTEGER)', CUSTOMER_TIES)} s
LEFT JOIN ({SNOW_DIM_COUNTRY_SQL}) co ON s.customer_country = co.country_name
LEFT JOIN ({SNOW_DIM_PET_CATEGORY_SQL}) pc ON s.pet_category = pc.category_name
LEFT JOIN ({SNOW_DIM_PET_SQL}) p ON s.customer_pet_name = p.pet_name AND s.customer_pet_type = p.pet_type
  AND s.customer_pet_breed = p.pet_breed AND pc.pet_category_id = p.pet_category_id"""

SNOW_DIM_SELLER_SQL = f"""
SELECT CAST(s.sale_seller_id AS INTEGER) AS seller_id, seller_first_name AS first_name,
       seller_last_name AS last_name, seller_email AS email,
       nullif(seller_postal_code, '') AS postal_code, co.country_id
FROM {_survivor_sql(_nb('sale_seller_id'), 'CAST(sale_seller_id AS INTEGER)', SELLER_TIES)} s
LEFT JOIN ({SNOW_DIM_COUNTRY_SQL}) co ON s.seller_country = co.country_name"""


def _opt_date(c: str) -> str:
    return f"CASE WHEN {_nb(c)} THEN strptime({c}, '%m/%d/%Y')::DATE END"


SNOW_DIM_PRODUCT_SQL = f"""
SELECT CAST(s.sale_product_id AS INTEGER) AS product_id, product_name AS name,
       CAST(nullif(product_price, '') AS DECIMAL(10,2)) AS price,
       CAST(nullif(product_quantity, '') AS INTEGER) AS stock_quantity,
       CAST(CAST(nullif(product_weight, '') AS DECIMAL(18,6)) AS DECIMAL(10,2)) AS weight,
       product_color AS color, product_size AS size, product_material AS material,
       product_description AS description,
       CAST(nullif(product_rating, '') AS DECIMAL(3,1)) AS rating,
       CAST(nullif(product_reviews, '') AS INTEGER) AS reviews,
       {_opt_date('product_release_date')} AS release_date,
       {_opt_date('product_expiry_date')} AS expiry_date,
       pc.category_id, b.brand_id, su.supplier_id
FROM {_survivor_sql(_nb('sale_product_id'), 'CAST(sale_product_id AS INTEGER)', PRODUCT_TIES)} s
LEFT JOIN ({SNOW_DIM_PRODUCT_CATEGORY_SQL}) pc ON s.product_category = pc.category_name
LEFT JOIN ({SNOW_DIM_BRAND_SQL}) b ON s.product_brand = b.brand_name
LEFT JOIN ({SNOW_DIM_SUPPLIER_SQL}) su ON s.supplier_name = su.name"""

SNOW_DIM_STORE_SQL = f"""
SELECT (row_number() OVER (ORDER BY s.store_name))::INTEGER AS store_id, s.store_name AS name,
       store_location AS location, store_phone AS phone, store_email AS email, c.city_id
FROM {_survivor_sql(_nb('store_name'), 'store_name', STORE_TIES)} s
LEFT JOIN {_CITY_NAMES} c ON s.store_city = c.city_name AND s.store_country = c.country_name"""

_OTHERS_ORDER = ", ".join(f"{c} NULLS LAST" for c in EXPORT_COLUMNS if c != "id")

SNOW_FACT_SALES_SQL = f"""
WITH r AS (SELECT *, {_DATE_SQL} AS d FROM pet_sale_csv
           WHERE {_nb('sale_customer_id')} AND {_nb('sale_seller_id')} AND {_nb('sale_product_id')}
             AND {_nb('sale_date')})
SELECT (row_number() OVER (ORDER BY TRY_CAST(id AS INTEGER) NULLS LAST, {_OTHERS_ORDER}))::BIGINT
         AS sale_id,
       dd.date_id, CAST(sale_customer_id AS INTEGER) AS customer_id,
       CAST(sale_seller_id AS INTEGER) AS seller_id, CAST(sale_product_id AS INTEGER) AS product_id,
       st.store_id, CAST(sale_quantity AS INTEGER) AS quantity,
       CAST(sale_total_price AS DECIMAL(10,2)) AS total_price
FROM r JOIN ({SNOW_DIM_DATE_SQL}) dd ON r.d = dd.full_date
LEFT JOIN ({SNOW_DIM_STORE_SQL}) st ON r.store_name = st.name"""
