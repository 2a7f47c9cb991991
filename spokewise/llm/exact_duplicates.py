"""Groups of documents with equal texts, however large a group is.

Texts are equal when they are identical after A-Z are lower-cased.  Each task
first merges the equal texts it reads itself.  What is left is shuffled by the
digest of the text and merged there.  The copies of a text that makes up more
than a thousandth of the table are dealt over salts, so that no task receives
all of them, and the winners of the salts are merged last.  Every merge compares
whole texts; the digest only says where a text goes.

Odd input: a null text counts as an empty one.  Rows that repeat an id are
counted each.  A null id never wins over another; where all ids of a group are
null, ``keep_id`` is null and the rows count as kept.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.columns import ascii_lower
from spokewise.session import join_path, work_dir

#: Digests with more than one in so many rows are dealt over salts; there are fewer of them than this.
HOT_SHARE = 1000
SALTS = 64


def sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` of each row of ``docs``.

    ``keep_id`` is the largest id among the rows with an equal text; only that
    row is ``kept``.  Any ``digest`` gives the same groups; one that is equal
    for many different texts makes the job slower.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "exact-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(join_path(folder, name))
        return spark.read.schema(frame.schema).parquet(join_path(folder, name))

    rows = (docs.select(F.col(id_col).alias("doc_id"),
                        ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
            .withColumn("digest", digest(F.col("text"))))
    keys = stored(rows.select("doc_id", "digest"), "keys")
    counts = keys.groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
    hot = stored(counts.where(F.col("n") * HOT_SHARE > keys.count()).select("digest", F.lit(True).alias("hot")), "hot")

    def salted(frame: DataFrame) -> DataFrame:
        """``frame`` with a ``salt``: 0, or for hot digests one of 1 to ``SALTS``."""
        salt = F.when(F.col("hot"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int") + 1).otherwise(0)
        return frame.join(F.broadcast(hot), "digest", "left").withColumn("salt", salt).drop("hot")

    winners = _merged(salted(rows).select("digest", "salt", "text", F.col("doc_id").alias("keep_id"),
                                          F.lit(1).cast("long").alias("group_size")), "digest", "salt", "text")
    is_hot = F.col("salt") > 0
    short = stored(winners.withColumn("text", F.when(is_hot, F.col("text"))), "winners")
    groups = short.where(~is_hot).drop("salt", "text").withColumn("salts", F.array(F.lit(0))).unionByName(
        _merged(short.where(is_hot), "digest", "text").drop("text")
        .withColumn("salts", F.sequence(F.lit(1), F.lit(SALTS))))
    if groups.groupBy("digest").count().where("count > 1").isEmpty():
        copies = groups.where("group_size > 1").withColumn("salt", F.explode("salts")).drop("salts")
        found = salted(keys).join(copies, ["digest", "salt"], "left")
    else:  # a digest stands for several texts, so rows find their group by the text itself
        found = rows.join(_merged(winners, "digest", "text"), ["digest", "text"])
    return (found.withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long")))
            .withColumn("keep_id", F.when(F.col("group_size") > 1, F.col("keep_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))


def keep_last(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each distinct text, that with the largest id, all columns unchanged.

    Of rows that share both id and text any one stays.
    """
    last = (group(docs, id_col, text_col).where("kept")
            .select(F.struct("doc_id", "digest").alias("_text_key")).distinct())
    key = F.struct(F.col(id_col).alias("doc_id"),
                   sha256(ascii_lower(F.coalesce(F.col(text_col), F.lit("")))).alias("digest"))
    return (docs.withColumn("_text_key", key).join(last, "_text_key", "left_semi")
            .dropDuplicates(["_text_key"]).drop("_text_key"))
