"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote: documents of low quality go, repeated passages
of lines are cut, one document of each near-duplicate group stays, documents that hold benchmark
items go, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import decontaminate, line_chunks, packing, quality_neighbours, simhash_tree
from tallyhouse.llm.documents import read_documents
from tallyhouse.llm.vocabulary import default_vocabulary
from tallyhouse.session import fresh_folder
from tallyhouse.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the vote of their nearest labelled neighbours accepts."""
    labels = read_table(spark, folder, "labels").where(~quality_neighbours.held_out())
    model = quality_neighbours.fit_quality_model(read_documents(spark, folder), labels)
    return quality_neighbours.keep_good_documents(docs, model)


def line_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of lines that an earlier one has; those left empty go."""
    return line_chunks.keep_new_lines(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_tree.keep_one_of_each(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.keep_uncontaminated(docs, read_table(spark, folder, "benchmark"))


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces with their places in training sequences."""
    return packing.pack(docs, default_vocabulary())


STAGES = [
    ("quality classifier", quality_stage),
    ("line dedup", line_stage),
    ("SimHash near-dedup", near_duplicate_stage),
    ("benchmark decontamination", benchmark_stage),
    ("best-fit packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; each result is stored as Parquet in a
    new folder under ``spark.checkpoint.dir`` and read again by the next stage."""
    docs, out = read_documents(spark, folder), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
