"""URL filter: allow and block rules, then a character language model.

Two Markov models of variable order learn how accepted and rejected URLs are
spelled; a URL's score is the difference of their log-likelihoods per
character of host and path.  Rejected examples are URLs whose host or path
names a service that a corpus should not hold; all others are accepted examples.  The threshold is
calibrated on a tenth of the URLs that the models have not seen.

Characters fold to 32 classes and contexts have at most three, so the counts
of a model fit a table of 32^4 cells, whatever the corpus.

Odd input: a null URL or one without ``://`` has an empty host and path; it
matches no rule and is allowed unless the model rejects it; repeated rows get
equal verdicts; without rejected examples the model rejects nothing.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.columns import ascii_lower

#: Kinds of service to keep out: adverts, spam, gambling, pharmacies, adult.
REJECTED_TERMS = ("ads", "advert", "adult", "bet", "bets", "casino", "pills", "poker", "porn", "spam",
                  "tracker", "viagra", "xxx")
#: (host, path, verdict): for the host and its subdomains, and paths that start so.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

ORDER = 3
_CLASSES = 32
#: Class of each byte: 0 for the start, then letters, digits, "." "-" "/", others.
_FOLD = np.full(256, 31, np.int64)
_FOLD[np.frombuffer(string.ascii_lowercase.encode(), np.uint8)] = np.arange(1, 27)
_FOLD[np.frombuffer(string.ascii_uppercase.encode(), np.uint8)] = np.arange(1, 27)
_FOLD[np.frombuffer(string.digits.encode(), np.uint8)] = 27
_FOLD[np.frombuffer(b".-/", np.uint8)] = (28, 29, 30)


def cells(text: str) -> np.ndarray:
    """For each character of ``text`` its context and itself, as a cell of the count table."""
    folded = np.concatenate([np.zeros(ORDER, np.int64), _FOLD[np.frombuffer(text.encode(), np.uint8)]])
    n = len(folded) - ORDER
    return sum(folded[k:k + n] << 5 * (ORDER - k) for k in range(ORDER + 1))


def log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each cell's character after its context.

    Orders are blended from none upwards (Witten and Bell): a context counts
    for more the oftener it was seen and the fewer characters followed it.
    """
    table = counts.reshape((_CLASSES,) * (ORDER + 1)).astype(float)
    blended = np.full(_CLASSES, 1 / _CLASSES)
    for order in range(ORDER + 1):
        seen = table.sum(axis=tuple(range(ORDER - order)))
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        blended = np.where(total > 0, (seen + kinds * blended) / np.maximum(total + kinds, 1), blended)
    return np.log(blended).ravel()


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of ``url``; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return ascii_lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest of ``rules`` that fits, else null."""
    found = F
    for at, start, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == at) | host.endswith(f".{at}")) & path.startswith(start)
        found = found.when(fits, F.struct(F.lit(at + start).alias("rule"), F.lit(verdict).alias("verdict")))
    return found


def _train(urls: DataFrame) -> dict[bool, np.ndarray]:
    """Count tables of the accepted (False) and rejected (True) URLs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, bad = batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False)
            for kind in (False, True):
                own = [cells(t) for t, b in zip(texts, bad) if b == kind]
                at, n = np.unique(np.concatenate([np.empty(0, np.int64), *own]), return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(at), kind)), pa.array(at), pa.array(n)],
                                      names=["bad", "cell", "n"])

    # At most two rows per cell of the table reach the driver.
    totals = (urls.mapInArrow(count, "bad boolean, cell long, n long")
              .groupBy("bad", "cell").agg(F.sum("n").alias("n")).toPandas())
    tables = {}
    for kind in (False, True):
        own, tables[kind] = totals[totals["bad"] == kind], np.zeros(_CLASSES ** (ORDER + 1))
        tables[kind][own["cell"].to_numpy(np.int64)] = own["n"]
    return tables


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
          rejected_terms: Sequence[str] = REJECTED_TERMS,
          id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of each URL.

    The longest of ``rules`` that fits decides; otherwise a URL is blocked if
    it is more like the rejected examples than the calibrated threshold allows.
    """
    host, path = split_url(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    terms = "|".join(map(re.escape, rejected_terms))
    whole = F.concat("host", "path")
    bad = F.lower(whole).rlike(rf"(^|[./_-])({terms})([./_-]|$)")
    examples = urls.where("host != ''").select(
        whole.alias("url"), bad.alias("bad"), (F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(10)) == 0).alias("held"))
    tables = _train(examples.where("not held").select("url", "bad"))
    ratio = (log_likelihoods(tables[True]) - log_likelihoods(tables[False])).astype(np.float32)
    if not tables[True].any():
        ratio[:] = 0

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return text.map(lambda t: float(ratio[cells(t)].mean()) if t else 0.0)

    # Threshold with the fewest mistakes per class on held-out URLs, from a histogram of scores.
    binned = (examples.where("held").select("bad", F.round(score("url") * 100).cast("int").alias("bin"))
              .where("bin between -2000 and 2000").groupBy("bad", "bin").agg(F.count(F.lit(1)).alias("n")).collect())
    threshold = calibrate([(r["bin"] / 100, r["bad"], r["n"]) for r in binned])
    by_rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (urls.withColumn("found", by_rule).withColumn("score", score(F.concat("host", "path")))
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(F.col("score") > threshold, "block").otherwise("allow"))
                    .alias("verdict"), "score"))


def calibrate(scored: Sequence[tuple[float, bool, int]]) -> float:
    """The threshold that best parts (score, rejected, count) examples, in the
    middle of the gap if there is one; infinite without rejected examples."""
    bad, good = (sum(n for _, b, n in scored if b == kind) for kind in (True, False))
    if not bad:
        return float("inf")
    ordered = sorted(scored)
    wrong = best = good and 1.0
    at = ordered[0][0] - 0.01
    for k, (value, is_bad, n) in enumerate(ordered):
        wrong += n / bad if is_bad else -n / good
        following = ordered[k + 1][0] if k + 1 < len(ordered) else value
        if following != value and wrong < best - 1e-12:
            best, at = wrong, (value + following) / 2
    return at
