"""Streaming ingest and running monthly revenue, with a stop and restart between waves."""

from __future__ import annotations

from decimal import Decimal

from tallyhouse.schemas import EXPORT_COLUMNS, typed_staging_schema
from tallyhouse.streaming.csv_ingest import start_csv_ingest
from tallyhouse.streaming.monthly_revenue import current_revenue, start_monthly_revenue


def _staging_rows(spark, rows):
    names = typed_staging_schema().fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], typed_staging_schema())


def test_monthly_revenue_counts_late_rows_across_restart(spark, tmp_path):
    watched, result, progress = (str(tmp_path / d) for d in ("in", "out", "state"))
    # Made-up sales: the second wave holds a row dated two years back and bad dates.
    first = [
        {"id": 1, "sale_date": "3/7/2023", "sale_total_price": Decimal("10.00")},
        {"id": 2, "sale_date": "03/20/2023", "sale_total_price": Decimal("5.50")},
    ]
    second = [
        {"id": 3, "sale_date": "1/2/2021", "sale_total_price": Decimal("7.25")},
        {"id": 4, "sale_date": "3/1/2023", "sale_total_price": None},
        {"id": 5, "sale_date": "2/30/2023", "sale_total_price": Decimal("99.00")},
        {"id": 6, "sale_date": None, "sale_total_price": Decimal("1.00")},
    ]
    _staging_rows(spark, first).coalesce(1).write.parquet(f"{watched}/wave-1")
    start_monthly_revenue(spark, f"{watched}/*/*.parquet", typed_staging_schema(), result, progress).awaitTermination()
    _staging_rows(spark, second).coalesce(1).write.parquet(f"{watched}/wave-2")
    start_monthly_revenue(spark, f"{watched}/*/*.parquet", typed_staging_schema(), result, progress).awaitTermination()
    got = {(r["year"], r["month"]): (r["total_revenue"], r["total_orders"]) for r in spark.read.parquet(result).collect()}
    assert got == {(2023, 3): (15.5, 3), (2021, 1): (7.25, 1)}

    switched = str(tmp_path / "switched")
    start_monthly_revenue(spark, f"{watched}/*/*.parquet", typed_staging_schema(), switched, f"{progress}-2",
                          max_files_per_trigger=1, without_gap=True).awaitTermination()
    assert sorted(current_revenue(spark, switched).collect()) == sorted(spark.read.parquet(result).collect())


def test_csv_ingest_is_exactly_once_across_restart(spark, tmp_path):
    watched, staging, progress = (str(tmp_path / d) for d in ("in", "staging", "state"))
    header = ",".join(EXPORT_COLUMNS)

    def export(name: str, ids: list[str]) -> None:
        folder = tmp_path / "in" / name
        folder.mkdir(parents=True)
        rest = "," * (len(EXPORT_COLUMNS) - 1)
        # Made-up records: only the id is filled in.
        (folder / "part-0.csv").write_text(header + "\n" + "".join(f"{i}{rest}\n" for i in ids))

    export("f1", ["1", "2"])
    export("f2", ["2", "3"])
    start_csv_ingest(spark, f"{watched}/*/*.csv", staging, progress, max_files_per_trigger=1).awaitTermination()
    export("f3", ["4"])
    start_csv_ingest(spark, f"{watched}/*/*.csv", staging, progress, max_files_per_trigger=1).awaitTermination()
    start_csv_ingest(spark, f"{watched}/*/*.csv", staging, progress, max_files_per_trigger=1).awaitTermination()
    ids = sorted(r["id"] for r in spark.read.parquet(staging).collect())
    assert ids == ["1", "2", "2", "3", "4"]
