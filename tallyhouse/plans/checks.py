"""Integrity checks of the warehouse as Spark jobs returning violation counts.

Each check is one pass per table: keys are counted with a grouped aggregate (combined
map-side), foreign keys are first reduced to distinct child values with their row counts
and then anti-joined to the parent keys, and column rules are conditional counts in a
single aggregate. ``enforce`` turns a report into a failure for strict builds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions import nonblank
from tallyhouse.functions.scalar import exact_value
from tallyhouse.schemas import (
    DEFAULT_TEXT_WIDTH,
    EXPORT_COLUMNS,
    TEXT_WIDTHS,
    UNBOUNDED_TEXT,
    column_type,
    declared_domain,
)
from tallyhouse.tables import read_star, read_table


class IntegrityError(RuntimeError):
    """Raised by a strict build when a check finds violations."""


def _long(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("bigint")


def primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: rows whose key has a NULL part plus rows whose key occurs more than once."""
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        _long(F.sum(F.when(null_key, F.col("n")).when(F.col("n") > 1, F.col("n")).otherwise(0)))
        .alias("violations")
    )


def unique_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: rows whose complete key occurs more than once; keys with a NULL are ignored."""
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    counts = df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(_long(F.sum(F.when(F.col("n") > 1, F.col("n")))).alias("violations"))


def foreign_key_violations(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """One row: child rows with a non-NULL reference that matches no parent key."""
    refs = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(key).alias(column))
    missing = refs.join(keys, column, "left_anti")
    return missing.agg(_long(F.sum("n")).alias("violations"))


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per required column with its NULL count (empty strings are not NULL)."""
    counted = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counted.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(c).cast("bigint").alias("violations"))
        for c in columns
    ])).alias("r")).select("r.*")


def key_and_null_violations(
    df: DataFrame, table: str, key: str, required: Sequence[str]
) -> DataFrame:
    """Primary-key and NOT NULL violations of one table in a single grouped pass.

    Rows (table_name, rule, violations): one for the key, one per required column. The NULL
    counts are carried through the key aggregation, so the table is read once.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(required)],
    )
    n = F.col("__n")
    totals = per_key.agg(
        _long(F.sum(F.when(F.col(key).isNull(), n).when(n > 1, n).otherwise(0))).alias("__key"),
        *[_long(F.sum(f"__null_{i}")).alias(f"__null_{i}") for i in range(len(required))],
    )
    rules = [(f"primary_key({key})", "__key")] + [
        (f"not_null({c})", f"__null_{i}") for i, c in enumerate(required)
    ]
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(col).alias("violations"))
        for rule, col in rules
    ])).alias("r")).select("r.*")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def enforce(report: DataFrame, what: str) -> DataFrame:
    """Raise ``IntegrityError`` when any ``violations`` is above zero; else return the report."""
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        raise IntegrityError(f"{what}: " + "; ".join(str(r.asDict()) for r in bad))
    return report


STAR_PRIMARY_KEYS = [
    ("star_customer", "customer", "customer_id"),
    ("star_product", "product", "product_id"),
    ("star_store", "store", "store_id"),
    ("star_supplier", "supplier", "supplier_id"),
    ("star_date", "date", "date_id"),
]

STAR_NATURAL_KEYS = [
    ("star_store", "store", ["store_name", "store_city"]),
    ("star_supplier", "supplier", ["supplier_name", "supplier_email"]),
    ("star_date", "date", ["full_date"]),
    ("star_customer", "customer", ["email"]),
]

STAR_REQUIRED = [
    ("star_fact_sale", "fact", ["customer_id", "seller_id", "product_id", "store_id",
                                "supplier_id", "date_id", "quantity", "total_price"]),
    ("star_date", "date", ["full_date", "day", "month", "year", "quarter"]),
    ("star_store", "store", ["store_name"]),
    ("star_supplier", "supplier", ["supplier_name"]),
]

STAR_REFERENCES = [
    ("customer_id", "star_customer", "customer", "customer_id"),
    ("product_id", "star_product", "product", "product_id"),
    ("store_id", "star_store", "store", "store_id"),
    ("supplier_id", "star_supplier", "supplier", "supplier_id"),
    ("date_id", "star_date", "date", "date_id"),
]


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key violations of the star dimensions, one row per table."""
    return _union([
        primary_key_violations(tables[attr], [key]).select(
            F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), "violations"
        )
        for name, attr, key in STAR_PRIMARY_KEYS
    ])


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated natural keys in the star dimensions, one row per table."""
    return _union([
        unique_violations(tables[attr], key).select(
            F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"), "violations"
        )
        for name, attr, key in STAR_NATURAL_KEYS
    ])


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs in the required columns of the star, one row per (table, column)."""
    return _union([null_counts(tables[attr], name, cols) for name, attr, cols in STAR_REQUIRED])


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact references that resolve to no dimension row, one row per reference."""
    return _union([
        foreign_key_violations(tables["fact"], col, tables[attr], key).select(
            F.lit(col).alias("child_column"), F.lit(parent).alias("parent_table"), "violations"
        )
        for col, parent, attr, key in STAR_REFERENCES
    ])


def _domain_violation(name: str) -> Column:
    c = F.col(name)
    dtype = column_type(name)
    if not isinstance(dtype, T.StringType):
        return nonblank(c) & exact_value(c, dtype).isNull()
    if name in UNBOUNDED_TEXT:
        return F.lit(False)
    return nonblank(c) & (F.length(c) > TEXT_WIDTHS.get(name, DEFAULT_TEXT_WIDTH))


def check_domains(raw_text: DataFrame) -> DataFrame:
    """Per export column: non-blank values that do not fit its declared type or width."""
    counted = raw_text.agg(*[F.count_if(_domain_violation(c)).alias(c) for c in EXPORT_COLUMNS])
    return counted.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(declared_domain(c)).alias("declared"),
                 F.col(c).cast("bigint").alias("violations"))
        for c in EXPORT_COLUMNS
    ])).alias("r")).select("r.*")


def check_row_counts(staging: DataFrame) -> DataFrame:
    """Staged rows against rows that reach the star fact, with the reasons for drops."""
    no_store = F.col("store_name").isNull() | F.col("store_city").isNull()
    no_supplier = F.col("supplier_name").isNull() | F.col("supplier_email").isNull()
    reaches = ~no_store & ~no_supplier
    price = F.col("sale_total_price")
    counted = staging.agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(reaches).alias("fact_rows"),
        F.count_if(no_store).alias("no_store"),
        F.count_if(no_supplier).alias("no_supplier"),
        F.sum(price).alias("staged_revenue"),
        F.sum(F.when(reaches, price)).alias("fact_revenue"),
    )
    return counted.select(
        F.col("staged_rows").cast("bigint"),
        F.col("fact_rows").cast("bigint"),
        (F.col("staged_rows") - F.col("fact_rows")).cast("bigint").alias("dropped_rows"),
        F.col("no_store").cast("bigint"),
        F.col("no_supplier").cast("bigint"),
        F.col("staged_revenue").cast("decimal(20,2)"),
        F.col("fact_revenue").cast("decimal(20,2)"),
    )


def star_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    s = read_star(spark, folder)
    return {"fact": s.fact, "customer": s.customer, "product": s.product, "store": s.store,
            "supplier": s.supplier, "date": s.date}


# Jobs over a warehouse folder.

def check_primary_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_primary_keys(star_tables(spark, folder))


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_unique(star_tables(spark, folder))


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_not_null(star_tables(spark, folder))


def check_foreign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_foreign_keys(star_tables(spark, folder))


def check_domains_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_domains(read_table(spark, folder, "pet_sale_csv"))


def check_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return check_row_counts(read_table(spark, folder, "pet_sale_staging"))


# DuckDB statements of the same reports.

def _pk_sql(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'primary_key' AS rule, "
        f"(SELECT count(*) FROM {table} WHERE {key} IS NULL) + coalesce((SELECT sum(n) FROM "
        f"(SELECT count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}) WHERE n > 1), 0)"
        f"::BIGINT AS violations"
    )


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(_pk_sql(t, k) for t, _, k in STAR_PRIMARY_KEYS)


def _unique_sql(table: str, key: list[str]) -> str:
    cols = ", ".join(key)
    present = " AND ".join(f"{k} IS NOT NULL" for k in key)
    return (
        f"SELECT '{table}' AS table_name, '{','.join(key)}' AS key_columns, "
        f"coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM {table} WHERE {present} "
        f"GROUP BY {cols}) WHERE n > 1), 0)::BIGINT AS violations"
    )


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(_unique_sql(t, k) for t, _, k in STAR_NATURAL_KEYS)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS violations FROM {t}"
    for t, _, cols in STAR_REQUIRED for c in cols
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_column, '{p}' AS parent_table, count(*)::BIGINT AS violations "
    f"FROM star_fact_sale f WHERE f.{c} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {p} d WHERE d.{k} = f.{c})"
    for c, p, _, k in STAR_REFERENCES
)


def _domain_sql(name: str) -> str:
    dtype = column_type(name)
    blank_ok = f"{name} IS NOT NULL AND {name} <> ''"
    if isinstance(dtype, T.IntegerType):
        bad = f"{blank_ok} AND TRY_CAST({name} AS INTEGER) IS NULL"
    elif isinstance(dtype, T.DecimalType):
        p, s = dtype.precision, dtype.scale
        bad = (f"{blank_ok} AND (TRY_CAST({name} AS DECIMAL({p},{s})) IS NULL OR "
               f"TRY_CAST({name} AS DECIMAL(38,18)) <> TRY_CAST({name} AS DECIMAL({p},{s})))")
    elif name in UNBOUNDED_TEXT:
        bad = "FALSE"
    else:
        bad = f"{blank_ok} AND length({name}) > {TEXT_WIDTHS.get(name, DEFAULT_TEXT_WIDTH)}"
    return (f"SELECT '{name}' AS column_name, '{declared_domain(name)}' AS declared, "
            f"count(*) FILTER (WHERE {bad})::BIGINT AS violations FROM pet_sale_csv")


CHECK_DOMAINS_SQL = "\nUNION ALL\n".join(_domain_sql(c) for c in EXPORT_COLUMNS)

CHECK_ROW_COUNTS_SQL = """
WITH s AS (SELECT *, store_name IS NULL OR store_city IS NULL AS no_store,
                  supplier_name IS NULL OR supplier_email IS NULL AS no_supplier
           FROM pet_sale_staging)
SELECT count(*)::BIGINT AS staged_rows,
       count(*) FILTER (WHERE NOT no_store AND NOT no_supplier)::BIGINT AS fact_rows,
       count(*) FILTER (WHERE no_store OR no_supplier)::BIGINT AS dropped_rows,
       count(*) FILTER (WHERE no_store)::BIGINT AS no_store,
       count(*) FILTER (WHERE no_supplier)::BIGINT AS no_supplier,
       sum(sale_total_price)::DECIMAL(20,2) AS staged_revenue,
       sum(sale_total_price) FILTER (WHERE NOT no_store AND NOT no_supplier)::DECIMAL(20,2)
         AS fact_revenue
FROM s"""
