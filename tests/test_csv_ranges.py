"""Large CSV files read in ranges, against the reader that takes a whole file."""

from __future__ import annotations

import random

import pytest
from warehouse_support import assert_same_rows, rows_of_spark

from tallyhouse.schemas import EXPORT_COLUMNS
from tallyhouse.sources.csv import read_text_staging


def _field(pick: random.Random) -> str:
    # Made-up field contents with everything that quotes protect.
    text = "".join(pick.choice(["a", "é", ",", "\n", '"', " ", "\r\n", "word"]) for _ in range(pick.randrange(9)))
    plain = not set(text) & set(',\n\r"')
    return text if plain and pick.random() < 0.8 else '"' + text.replace('"', '""') + '"'


@pytest.mark.parametrize("range_bytes", [37, 400, 5000, 1 << 20])
def test_ranges_give_the_same_records(spark, tmp_path, range_bytes):
    pick = random.Random(range_bytes)
    for name, records in (("one.csv", 60), ("two.csv", 9), ("header.csv", 0)):
        lines = [",".join(EXPORT_COLUMNS)]
        for i in range(records):
            long = '"' + "line\n" * pick.choice([0, 1, 300]) + '"'
            lines.append(",".join([str(i), long, *(_field(pick) for _ in EXPORT_COLUMNS[2:])]))
        (tmp_path / name).write_bytes(("\n".join(lines) + "\n").encode())
    whole = rows_of_spark(read_text_staging(spark, str(tmp_path)))
    settings = {"spark.sql.files.maxPartitionBytes": str(range_bytes), "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        split = rows_of_spark(read_text_staging(spark, str(tmp_path), large_files=True))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(whole) == 69
    assert_same_rows(split, whole)
