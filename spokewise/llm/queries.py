"""The text operators applied to a folder of staged tables.

Each function takes the session and the folder that holds
``documents.parquet``, ``pages.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import (collocations, decontaminate, exact_duplicates, html_text, licenses, line_dedup,
                           near_duplicates, packing, quality, token_files, url_filter, warc)
from spokewise.session import work_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is fit for training."""
    return quality.judge(_documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes, with their places."""
    return licenses.scan(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1024 tokens."""
    packed = packing.pack_documents(_documents(spark, folder), size=1024, end_id=2, digest=True)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once lines that many documents share are dropped."""
    kept = line_dedup.drop_common_lines(_documents(spark, folder), min_chars=40, min_docs=5)
    return kept.select("row.doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as binary shards and read them back."""
    path = work_dir(spark, "tokens")
    token_files.write(_documents(spark, folder), path, end_id=0)
    return token_files.read(spark, path, digest=True)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.group(_documents(spark, folder), words=4, percent=80)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one that stays of each."""
    return exact_duplicates.group(_documents(spark, folder)).withColumnRenamed("digest", "text_sha256")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most tightly bound phrases of each language."""
    return collocations.mine(_documents(spark, folder), top=2000)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain an item of the benchmark, with the items."""
    return decontaminate.find_items(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list what is read back from them."""
    path = work_dir(spark, "warc")
    warc.write(spark.read.parquet(f"{folder}/pages.parquet"), path, min_revisit_bytes=0)
    page = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+):", 1).cast("long")
    return warc.read(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    texts = html_text.extract(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked, and by which rule."""
    return url_filter.judge(spark.read.parquet(f"{folder}/pages.parquet"))
