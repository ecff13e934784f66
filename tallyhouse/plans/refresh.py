"""End-to-end warehouse refresh: typed export to star, checks, marts once, every sink.

Each step writes its own folder and is committed by Spark's write protocol (a ``_SUCCESS``
marker appears only when the whole job succeeded). A restarted refresh skips the steps
that committed and redoes the rest; every write replaces what the same run wrote before, so
a run stopped at any point and started again ends with the same outputs as one
uninterrupted run, and no sink holds a duplicated row.

An output folder belongs to one input. Its checksum is stored first, and a refresh of other
rows into the same folder is refused.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import checks, marts, report_jobs, star
from tallyhouse.sinks.target import Target
from tallyhouse.tables import read_built_star, write_counted

MART_DATASETS = {
    "mart_products": "report_products_sales",
    "mart_customers": "report_customers_sales",
    "mart_time": "report_time_sales",
    "mart_stores": "report_stores_sales",
    "mart_suppliers": "report_suppliers_sales",
    "mart_product_quality": "report_product_quality",
}

STEPS = ["star", "checks", "marts", "columnar", "wide_column", "graph", "documents", "key_value"]


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def _mark_done(spark: SparkSession, root: str, step: str, counts: dict[str, int]) -> None:
    """Commit a step's marker, holding the rows each of its datasets received."""
    rows = [(name, n) for name, n in counts.items()]
    spark.createDataFrame(rows, "dataset string, row_count bigint").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{root}/_done/{step}")


def _step_done(spark: SparkSession, root: str, step: str) -> bool:
    return committed(spark, f"{root}/_done/{step}")


def _run_number(spark: SparkSession, staging: DataFrame, root: str) -> int:
    """The number of the run that ``root`` belongs to; fails if that run had other input."""
    found = staging.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*staging.columns).cast("decimal(20,0)")).cast("string").alias("checksum")).first()
    path = f"{root}/_done/input"
    if not committed(spark, path):
        spark.createDataFrame([(time.time_ns(), *found)], "run bigint, n bigint, checksum string").coalesce(
            1).write.mode("overwrite").parquet(path)
    run, *stored = spark.read.parquet(path).first()
    if tuple(stored) != tuple(found):
        raise ValueError(f"{root} holds the refresh of other input; name a new folder")
    return run


def refresh_warehouse(
    spark: SparkSession, staging: DataFrame, out_dir: str, strict: bool = False,
    until: str | None = None,
) -> DataFrame:
    """Run (or resume) the refresh into ``out_dir``; stop after step ``until`` if given.

    With ``strict`` the refresh stops when the star has key or reference violations, also
    when an earlier run has already counted them.
    Returns one row per produced dataset (seven star tables and six marts) with its rows.
    """
    root = out_dir.rstrip("/")
    star_root = f"{root}/star"
    run = _run_number(spark, staging, root)
    for step in STEPS:
        counts: dict[str, int] = {}
        if _step_done(spark, root, step):
            pass
        elif step == "star":
            counts = {r["table_name"]: r["row_count"] for r in star.build_star(spark, staging, star_root).collect()}
        elif step == "checks":
            built = read_built_star(spark, star_root)
            tables = {"fact": built.fact, "customer": built.customer, "product": built.product,
                      "store": built.store, "supplier": built.supplier, "date": built.date}
            checks.check_primary_keys(tables).write.mode("overwrite").parquet(f"{root}/checks/primary_keys")
            checks.check_foreign_keys(tables).write.mode("overwrite").parquet(f"{root}/checks/foreign_keys")
        elif step == "marts":
            names = {table: name for name, table in MART_DATASETS.items()}
            for table, mart in marts.build_marts(read_built_star(spark, star_root)).items():
                counts[names[table]] = write_counted(mart, f"{root}/marts/{table}")
        else:
            stored = {t: spark.read.parquet(f"{root}/marts/{t}") for t in report_jobs.MART_KEYS}
            target = Target(f"{root}/sinks/{step}")
            if step == "graph":
                report_jobs.write_graph_reports(stored, target, run)
            elif step == "key_value":
                report_jobs.write_key_value_reports(stored, target, run)
            else:
                {"columnar": report_jobs.write_columnar_reports,
                 "wide_column": report_jobs.write_wide_column_reports,
                 "documents": report_jobs.write_document_reports}[step](stored, target)
        if not _step_done(spark, root, step):
            _mark_done(spark, root, step, counts)
        if step == "checks" and strict:
            for name in ("primary_keys", "foreign_keys"):
                checks.enforce(spark.read.parquet(f"{root}/checks/{name}"), name)
        if step == until:
            break
    return _dataset_counts(spark, root)


def _dataset_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every produced dataset, as recorded by the committed star and mart steps."""
    done = [f"{root}/_done/{step}" for step in ("star", "marts") if committed(spark, f"{root}/_done/{step}")]
    if not done:
        return spark.createDataFrame([], "dataset string, row_count bigint")
    return spark.read.parquet(*done).select("dataset", "row_count")


def warehouse_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """A full refresh from the folder's typed staging into a new output folder."""
    from tallyhouse.session import fresh_folder
    from tallyhouse.tables import read_table

    return refresh_warehouse(spark, read_table(spark, folder, "pet_sale_staging"), fresh_folder(spark, "refresh"))


def _refresh_sql() -> str:
    """Dataset counts of a refresh: the star built from staging and the marts over it."""
    from tallyhouse.plans import star as star_plan

    built = (
        f"star_fact_sale AS ({star_plan.STAR_FACT_SALES_SQL}), "
        f"star_customer AS ({star_plan.STAR_DIM_CUSTOMER_SQL}), "
        f"star_product AS ({star_plan.STAR_DIM_PRODUCT_SQL}), "
        f"star_store AS ({star_plan.STAR_DIM_STORE_SQL}), "
        f"star_supplier AS ({star_plan.STAR_DIM_SUPPLIER_SQL}), "
        f"star_date AS ({star_plan.STAR_DIM_DATE_SQL})"
    )
    mart_sql = {
        "mart_products": marts.MART_PRODUCTS_SQL,
        "mart_customers": marts.MART_CUSTOMERS_SQL,
        "mart_time": marts.MART_TIME_SQL,
        "mart_stores": marts.MART_STORES_SQL,
        "mart_suppliers": marts.MART_SUPPLIERS_SQL,
        "mart_product_quality": marts.MART_PRODUCT_QUALITY_SQL,
    }
    parts = [f"SELECT table_name AS dataset, row_count FROM ({star_plan.STAR_BUILD_SQL})"]
    parts += [
        f"SELECT '{name}' AS dataset, (WITH {built} SELECT count(*) FROM ({sql}))::BIGINT AS row_count"
        for name, sql in mart_sql.items()
    ]
    return "\nUNION ALL\n".join(parts)


# DuckDB statement of a refresh's dataset counts over the folder's typed staging.
WAREHOUSE_REFRESH_SQL = _refresh_sql()
