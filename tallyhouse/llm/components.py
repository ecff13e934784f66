"""Connected components of a link table, by repeated re-linking to the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import stored


def _relinked(links: DataFrame, up: bool) -> DataFrame:
    """Every node's larger (``up``) or smaller neighbours linked to its smallest one instead.

    ``links`` holds (a, b) with a > b. The minimum per node is combined before the shuffle
    and joined back, so no node's neighbours are ever gathered in one place.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if up else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = both.join(least, "a")
    if up:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label): for every linked node but the smallest of its component, that smallest.

    ``links`` has two integer columns, ``a`` and ``b``, in any direction. The loop ends when
    the links no longer change; each round is stored in the shared checkpoint folder.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    state = None
    while True:
        row = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state or not row[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
        state = tuple(row)
        links = stored(_relinked(_relinked(links, up=True), up=False))
