"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the folder of staged tables.  ``run`` stores the result of every stage as
Parquet in the shared work folder and reads it again for the next, so a lost
executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.llm import decontaminate, line_dedup, near_duplicates, packing, quality
from spokewise.session import join_path, work_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that no quality rule rejects."""
    return quality.keep_good(docs.select(*COLUMNS))


def shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share from all but one of them."""
    return line_dedup.replace_common_lines(docs.select(*COLUMNS))


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one(docs.select(*COLUMNS), words=5, percent=80)


def benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that contain no item of the benchmark."""
    return decontaminate.drop_contaminated(docs.select(*COLUMNS), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024 tokens."""
    return packing.pack_documents(docs, size=1024)


STAGES = [
    ("quality rules", quality_rules),
    ("line deduplication", shared_lines),
    ("near duplicates", near_duplicate_documents),
    ("benchmark decontamination", benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed token pieces of ``documents`` in the folder ``sf_dir``."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = join_path(folder, f"stage-{k + 1}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
