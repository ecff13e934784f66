"""Export batches merged into an existing star warehouse, one after another.

The warehouse is a folder of versions (``tallyhouse.versions``). A merge writes the merged
dimensions and the batch's sales into new folders and publishes them together with the batch's id.
So sales merged earlier are neither read nor written again, a merge that stops at any point has
changed nothing and can be repeated, and a batch that was merged before is left out.

Dimension rows of the batch replace the warehouse's rows with the same key or are added; NULL
equals NULL in keys. Stores and suppliers are known by name and city or e-mail: they keep their
ids, and new ones get the ids after the highest in use.

A warehouse can also keep its six marts. It then stores the sale totals that they are made of, adds
each batch's totals to them and derives the marts from the sums and the merged dimensions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import add_positions
from tallyhouse.plans import checks, marts, star
from tallyhouse.session import fresh_folder
from tallyhouse.sources.tables import conform
from tallyhouse.tables import Star, read_star, read_table
from tallyhouse.versions import Version, load, new_folder, publish, read

KEYED = {
    "customer": (star.star_dim_customer, "customer_id"),
    "seller": (star.star_dim_seller, "seller_id"),
    "product": (star.star_dim_product, "product_id"),
    "date": (star.star_dim_date, "date_id"),
}
NAMED = {
    "store": (star.star_dim_store, star.STORE_KEY, "store_id"),
    "supplier": (star.star_dim_supplier, star.SUPPLIER_KEY, "supplier_id"),
}
DIMENSIONS = [*KEYED, *NAMED]


def _same_key(a: DataFrame, b: DataFrame, key: list[str]) -> Column:
    return reduce(Column.__and__, (a[k].eqNullSafe(b[f"new_{k}"]) for k in key))


def _replaced(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """``old`` with the rows of ``new`` added or in place of those with the same key."""
    keys = new.select(*(F.col(k).alias(f"new_{k}") for k in key))
    return old.join(keys, _same_key(old, keys, key), "left_anti").unionByName(conform(new, old.schema))


def _with_known_ids(old: DataFrame, new: DataFrame, key: list[str], id_name: str) -> DataFrame:
    """``new`` with the ids that ``old`` has for its keys, and unused ids for other keys."""
    rows = new.drop(id_name)
    keys = old.select(id_name, *(F.col(k).alias(f"new_{k}") for k in key))
    found = rows.join(keys, _same_key(rows, keys, key), "left").select(id_name, *rows.columns)
    highest = old.agg(F.max(id_name)).first()[0] or 0
    unknown = found.where(F.col(id_name).isNull()).drop(id_name)
    added = add_positions(unknown, [F.col(k).asc_nulls_first() for k in key], id_name, highest + 1)
    return found.where(F.col(id_name).isNotNull()).unionByName(added)


def merged_dimension(name: str, old: DataFrame | None, staging: DataFrame) -> DataFrame:
    """One dimension after the batch ``staging``; without ``old`` rows, that of the batch alone."""
    if name in KEYED:
        build, key = KEYED[name]
        return build(staging) if old is None else _replaced(old, build(staging), [key])
    build, key, id_name = NAMED[name]
    if old is None:
        return build(staging)
    return _replaced(old, _with_known_ids(old, build(staging), key, id_name), key)


def batch_id(staging: DataFrame) -> str:
    """An id that equal batches share, whatever the order of their rows."""
    row = F.xxhash64(*staging.columns)
    return "-".join(map(str, staging.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(row.cast("decimal(38,0)")), F.lit(0)),
        F.coalesce(F.sum(F.xxhash64(row, *staging.columns).cast("decimal(38,0)")), F.lit(0))).first()))


def adopt(spark: SparkSession, root: str, tables: dict[str, str], with_marts: bool = False) -> Version:
    """Begin a warehouse at ``root`` with stored star tables, which stay where they are.

    ``tables`` names the folders of ``fact`` and the ``DIMENSIONS``. With ``with_marts`` the warehouse
    keeps its six marts from here on; this is the only time that all sales are read for them.
    """
    first = load(spark, root)
    if first.number:
        raise ValueError(f"{root} already holds a warehouse")
    version = first.following({name: [path] for name, path in tables.items()})
    if with_marts:
        fact, folder = read(spark, version, "fact"), new_folder(root)
        for name in marts.TOTALS:
            empty = marts.sale_totals(fact.limit(0), name)
            marts.add_totals(empty, marts.sale_totals(fact, name), name).write.parquet(f"{folder}/totals_{name}")
        version = first.following(version.tables | _mart_folders(spark, version, folder))
    return publish(spark, root, version)


def read_version(spark: SparkSession, version: Version) -> Star:
    """The star tables of one version."""
    return Star(*(read(spark, version, name) for name in ("fact", "customer", "product", "store", "supplier", "date")))


def _mart_folders(spark: SparkSession, version: Version, folder: str) -> dict[str, list[str]]:
    """Write the marts of the totals in ``folder`` and the dimensions of ``version``."""
    totals = {name: spark.read.parquet(f"{folder}/totals_{name}") for name in marts.TOTALS}
    built = marts.marts_from_totals(totals, read_version(spark, version))
    for name, mart in built.items():
        mart.write.parquet(f"{folder}/{name}")
    return {name: [f"{folder}/{name}"] for name in [*(f"totals_{t}" for t in totals), *built]}


def merge_batch(spark: SparkSession, root: str, staging: DataFrame, batch: str | None = None,
                strict: bool = False) -> Version:
    """Merge the batch ``staging`` into the warehouse at ``root`` and return the latest version.

    ``batch`` identifies it, by default by its rows. With ``strict``, a batch after which more rows
    would break a rule of the warehouse is refused.
    """
    version, batch = load(spark, root), batch or batch_id(staging)
    if batch in version.batches:
        return version
    if strict:
        worse = check_batch(read_version(spark, version), staging).where("after > before").collect()
        if worse:
            raise checks.IntegrityError("; ".join(str(row.asDict()) for row in worse))
    folder = new_folder(root)
    tables = {}
    for name in DIMENSIONS:
        old = read(spark, version, name) if name in version.tables else None
        merged_dimension(name, old, staging).write.parquet(f"{folder}/{name}")
        tables[name] = [f"{folder}/{name}"]
    store, supplier = (spark.read.parquet(*tables[name]) for name in NAMED)
    sales = star.star_fact_sales(staging, store, supplier)
    earlier = version.tables.get("fact", [])
    if earlier:
        sales = conform(sales, spark.read.parquet(earlier[0]).schema)
    sales.write.parquet(f"{folder}/fact")
    tables["fact"] = [*earlier, f"{folder}/fact"]
    if "totals_product" in version.tables:
        added = spark.read.parquet(f"{folder}/fact")
        for name in marts.TOTALS:
            stored = read(spark, version, f"totals_{name}")
            marts.add_totals(stored, marts.sale_totals(added, name), name).write.parquet(f"{folder}/totals_{name}")
        tables |= _mart_folders(spark, version.following(tables), folder)
    return publish(spark, root, version.following(tables, batch))


def sales_with_names(built: Star) -> DataFrame:
    """Every sale with what the dimensions say of its date, customer, product, store and supplier."""
    return (
        built.fact.join(built.date.select("date_id", "full_date"), "date_id", "left")
        .join(built.customer.select("customer_id", F.col("country").alias("customer_country")), "customer_id", "left")
        .join(built.product.select("product_id", F.col("price").alias("product_price")), "product_id", "left")
        .join(built.store.select("store_id", *star.STORE_KEY), "store_id", "left")
        .join(built.supplier.select("supplier_id", *star.SUPPLIER_KEY), "supplier_id", "left")
        .select(F.col("sale_id").cast("bigint").alias("sale_id"), "full_date", "customer_country", "product_price",
                *star.STORE_KEY, *star.SUPPLIER_KEY, "quantity", "total_price"))


def _violations(built: Star, count: str) -> DataFrame:
    """All rules of the star with the violations that it has, as column ``count``."""
    tables = vars(built)
    keys = {name: key for name, _, key in checks.STAR_PRIMARY_KEYS}
    key_name = F.create_map(*(F.lit(x) for pair in keys.items() for x in pair))[F.col("table_name")]
    reports = [
        checks.check_primary_keys(tables).withColumn("column_names", key_name),
        checks.check_unique(tables).withColumnRenamed("key_columns", "column_names").withColumn("rule", F.lit("unique")),
        checks.check_foreign_keys(tables).select(
            F.lit("star_fact_sale").alias("table_name"), F.lit("foreign_key").alias("rule"),
            F.col("child_column").alias("column_names"), "violations"),
        checks.check_not_null(tables).withColumnRenamed("column_name", "column_names").withColumn("rule", F.lit("not_null")),
    ]
    return reduce(DataFrame.unionByName, reports).select(
        "rule", "table_name", "column_names", F.col("violations").alias(count))


def check_batch(built: Star, staging: DataFrame) -> DataFrame:
    """Per rule of the star, its violations before and after a merge of ``staging``; merges nothing."""
    after = {name: merged_dimension(name, getattr(built, name), staging) for name in DIMENSIONS if name != "seller"}
    sales = conform(star.star_fact_sales(staging, after["store"], after["supplier"]), built.fact.schema)
    merged = Star(fact=built.fact.unionByName(sales), **after)
    return _violations(built, "before").join(
        _violations(merged, "after"), ["rule", "table_name", "column_names"])


# Jobs over a warehouse folder holding the star tables and the next batch, ``pet_sale_staging``.

def adopt_folder(spark: SparkSession, folder: str, with_marts: bool = False) -> str:
    """A new warehouse of versions that begins with the star tables of ``folder``."""
    root = fresh_folder(spark, "warehouse")
    paths = {name: f"{folder.rstrip('/')}/star_{name}.parquet" for name in DIMENSIONS if name != "seller"}
    adopt(spark, root, paths | {"fact": f"{folder.rstrip('/')}/star_fact_sale.parquet"}, with_marts)
    return root


def star_merge_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """All sales, old and new, after the batch has been merged."""
    merged = merge_batch(spark, adopt_folder(spark, folder), read_table(spark, folder, "pet_sale_staging"))
    return sales_with_names(read_version(spark, merged))


def check_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the next batch would do to the rules of the stored star."""
    return check_batch(read_star(spark, folder), read_table(spark, folder, "pet_sale_staging"))


def mart_lines(spark: SparkSession, version: Version) -> DataFrame:
    """The six marts of a version as one table: keys as text, revenue, sales, average and rank."""
    # Mart, its table, its keys, and its columns for revenue, sales, average and rank.
    shapes = [
        ("mart_products", "report_products_sales", ["product_id"],
         ("total_revenue", "total_quantity_sold", "avg_rating", "sales_rank")),
        ("mart_customers", "report_customers_sales", ["customer_id"],
         ("total_spent", "order_count", "avg_order_value", "customer_rank")),
        ("mart_time", "report_time_sales", ["year", "month"], ("total_revenue", "total_orders", "avg_order_value", None)),
        ("mart_stores", "report_stores_sales", ["store_name", "store_city"],
         ("total_revenue", "total_orders", "avg_order_value", "store_rank")),
        ("mart_suppliers", "report_suppliers_sales", ["supplier_name", "supplier_email"],
         ("total_revenue", "total_orders", "avg_product_price", "supplier_rank")),
        ("mart_product_quality", "report_product_quality", ["product_id"],
         ("total_revenue", "total_quantity_sold", "rating", "quality_rank")),
    ]
    lines = []
    for name, table, keys, (revenue, sales, average, rank) in shapes:
        mart = read(spark, version, table)
        if name == "mart_suppliers":
            mart = mart.join(read(spark, version, "supplier").select("supplier_id", "supplier_email"), "supplier_id")
        first, second = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
        lines.append(mart.select(
            F.lit(name).alias("mart"), first.alias("key_1"), second.alias("key_2"), F.col(revenue).alias("revenue"),
            F.col(sales).alias("sales"), F.col(average).alias("average"),
            (F.col(rank) if rank else F.lit(None)).cast("int").alias("mart_rank")))
    return reduce(DataFrame.unionByName, lines)


def marts_merge_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """The six marts of a warehouse that keeps them, after the batch has been merged."""
    root = adopt_folder(spark, folder, with_marts=True)
    return mart_lines(spark, merge_batch(spark, root, read_table(spark, folder, "pet_sale_staging")))


# DuckDB statements of the same results. The star tables after the merge take the names of the
# stored ones, so that statements over a star can follow.

def _merged_keyed_sql(name: str, dimension_sql: str) -> str:
    key = KEYED[name][1]
    return f"""
before_{name} AS (SELECT * FROM star_{name}), batch_{name} AS ({dimension_sql}),
star_{name} AS (
  SELECT * FROM before_{name} o WHERE NOT EXISTS (
    SELECT 1 FROM batch_{name} n WHERE n.{key} IS NOT DISTINCT FROM o.{key})
  UNION ALL BY NAME SELECT * FROM batch_{name})"""


def _merged_named_sql(name: str, dimension_sql: str) -> str:
    _, (first, second), id_name = NAMED[name]
    same = f"n.{first} IS NOT DISTINCT FROM o.{first} AND n.{second} IS NOT DISTINCT FROM o.{second}"
    return f"""
before_{name} AS (SELECT * FROM star_{name}), batch_{name} AS ({dimension_sql}),
star_{name} AS (
  SELECT * FROM before_{name} o WHERE NOT EXISTS (SELECT 1 FROM batch_{name} n WHERE {same})
  UNION ALL BY NAME
  SELECT n.* REPLACE (coalesce(o.{id_name}, n.{id_name} + (SELECT max({id_name}) FROM before_{name})) AS {id_name})
  FROM batch_{name} n LEFT JOIN before_{name} o ON {same})"""


MERGED_STAR_SQL = ",".join([
    _merged_keyed_sql("customer", star.STAR_DIM_CUSTOMER_SQL), _merged_keyed_sql("product", star.STAR_DIM_PRODUCT_SQL),
    _merged_keyed_sql("date", star.STAR_DIM_DATE_SQL), _merged_named_sql("store", star.STAR_DIM_STORE_SQL),
    _merged_named_sql("supplier", star.STAR_DIM_SUPPLIER_SQL)]) + f""",
before_fact AS (SELECT * FROM star_fact_sale), batch_fact AS ({star.STAR_FACT_SALES_SQL}),
star_fact_sale AS (
  SELECT * FROM before_fact UNION ALL BY NAME
  SELECT f.* REPLACE (s.store_id AS store_id, u.supplier_id AS supplier_id) FROM batch_fact f
  JOIN batch_store bs ON f.store_id = bs.store_id
  JOIN star_store s ON s.store_name = bs.store_name AND s.store_city = bs.store_city
  JOIN batch_supplier bu ON f.supplier_id = bu.supplier_id
  JOIN star_supplier u ON u.supplier_name = bu.supplier_name AND u.supplier_email = bu.supplier_email)"""

STAR_MERGE_BATCH_SQL = f"""
WITH {MERGED_STAR_SQL}
SELECT f.sale_id::BIGINT AS sale_id, d.full_date, c.country AS customer_country, p.price AS product_price,
       s.store_name, s.store_city, u.supplier_name, u.supplier_email, f.quantity, f.total_price
FROM star_fact_sale f
LEFT JOIN star_date d ON f.date_id = d.date_id LEFT JOIN star_customer c ON f.customer_id = c.customer_id
LEFT JOIN star_product p ON f.product_id = p.product_id LEFT JOIN star_store s ON f.store_id = s.store_id
LEFT JOIN star_supplier u ON f.supplier_id = u.supplier_id"""

MARTS_MERGE_BATCH_SQL = f"""
WITH {MERGED_STAR_SQL}
SELECT 'mart_products' AS mart, product_id::VARCHAR AS key_1, NULL::VARCHAR AS key_2, total_revenue AS revenue,
       total_quantity_sold AS sales, avg_rating AS average, sales_rank AS mart_rank FROM ({marts.MART_PRODUCTS_SQL})
UNION ALL
SELECT 'mart_customers', customer_id::VARCHAR, NULL, total_spent, order_count, avg_order_value, customer_rank
FROM ({marts.MART_CUSTOMERS_SQL})
UNION ALL
SELECT 'mart_time', year::VARCHAR, month::VARCHAR, total_revenue, total_orders, avg_order_value, NULL
FROM ({marts.MART_TIME_SQL})
UNION ALL
SELECT 'mart_stores', store_name, store_city, total_revenue, total_orders, avg_order_value, store_rank
FROM ({marts.MART_STORES_SQL})
UNION ALL
SELECT 'mart_suppliers', m.supplier_name, u.supplier_email, total_revenue, total_orders, avg_product_price, supplier_rank
FROM ({marts.MART_SUPPLIERS_SQL}) m JOIN star_supplier u ON m.supplier_id = u.supplier_id
UNION ALL
SELECT 'mart_product_quality', product_id::VARCHAR, NULL, total_revenue, total_quantity_sold, rating, quality_rank
FROM ({marts.MART_PRODUCT_QUALITY_SQL})"""

_RULES_SQL = f"""
SELECT rule, table_name, CASE table_name WHEN 'star_customer' THEN 'customer_id' WHEN 'star_product' THEN 'product_id'
         WHEN 'star_store' THEN 'store_id' WHEN 'star_supplier' THEN 'supplier_id' ELSE 'date_id' END AS column_names,
       violations FROM ({checks.CHECK_PRIMARY_KEYS_SQL})
UNION ALL SELECT 'unique', table_name, key_columns, violations FROM ({checks.CHECK_UNIQUE_SQL})
UNION ALL SELECT 'foreign_key', 'star_fact_sale', child_column, violations FROM ({checks.CHECK_FOREIGN_KEYS_SQL})
UNION ALL SELECT 'not_null', table_name, column_name, violations FROM ({checks.CHECK_NOT_NULL_SQL})"""

CHECK_BATCH_SQL = f"""
SELECT b.rule, b.table_name, b.column_names, b.violations AS before, a.violations AS after
FROM ({_RULES_SQL}) b JOIN (WITH {MERGED_STAR_SQL} {_RULES_SQL}) a USING (rule, table_name, column_names)"""
