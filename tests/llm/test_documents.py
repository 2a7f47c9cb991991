"""Text operators on small made-up rows, odd ones included, against plain counts."""

import hashlib
import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokewise.llm import decontaminate, licenses, line_dedup, near_duplicates, packing, quality, token_files
from spokewise.session import work_dir

SCHEMA = "doc_id long, text string, n_words int, kept string"  # two names clash with results
PROSE = " ".join(f"{a}{b}" for a, b in itertools.product("abcdefghij", "klmnopqr"))
FOOTER = "All rights to this made-up footer line stay with nobody"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: prose, near copies, common lines, junk, null and empty texts."""
    words = PROSE.split()
    near = " ".join(["changed", *words[1:]])
    rows = {1: PROSE, 2: near, 3: PROSE, 4: None, 5: "", 6: " \n\t", 7: "few words", 8: "few words",
            9: "echo " * 90, 10: PROSE.upper().replace(" ", "! "), 11: "x " + " ".join(reversed(words)) * 300}
    rows |= {20 + k: f"{k} {FOOTER}\n  {FOOTER.upper()} \nline {k}\n" for k in range(6)}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, v, 0, "?") for k, v in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(text, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_quality(docs, empty, texts):
    rows = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    assert set(rows) == set(texts)
    assert {k for k, r in rows.items() if r["kept"]} == {1, 2, 3}
    assert rows[4]["n_words"] == 0 and rows[4]["base_failed"]
    assert rows[9]["n_repeat_words"] == 90 and rows[1]["n_repeat_words"] == 0
    good = quality.keep_good(docs)
    assert good.columns == docs.columns and good.where("doc_id in (1, 2, 3)").count() == 3
    assert quality.judge(empty).count() == 0


def test_licenses(spark, empty):
    made_up = {1: "Under the MIT license. under THE mit License", 2: None, 3: "CC-BY-NC 4.0", 4: "the mit of licence",
               5: "Licensed under the GNU General Public License, version 3."}
    rows = {r["doc_id"]: r for r in licenses.scan(
        spark.createDataFrame([(k, v, 0, "") for k, v in made_up.items()], SCHEMA)).collect()}
    assert (rows[1]["n_base"], rows[1]["first_word"], rows[1]["last_word"]) == (2, 0, 4)
    assert [rows[k]["base_labels"] for k in range(1, 6)] == ["mit", "", "cc-by-nc", "", ""]
    assert rows[5]["labels"] == "gpl-3" and rows[2]["n_words"] == 0 and rows[4]["first_word"] is None
    assert licenses.scan(empty).count() == 0


def test_notices_at_the_edges_of_documents(spark):
    """Made-up documents that begin or end inside each phrase, whichever of its words are common."""
    notices = [n.words.split() for n in (*licenses.BASE_PHRASES, *licenses.NOTICES)]
    parts = {" ".join(part) for words in notices for k in range(len(words)) for part in (words[k:], words[:k + 1])}
    phrases = {n.label: n.words for n in licenses.BASE_PHRASES}
    for common in ("apache", "license", "cc", "under the mit", ""):
        rows = [(k, f"{part} applies", 0, "") for k, part in enumerate(sorted(parts))] + [(1000 + k, common, 0, "") for k in range(300)]
        got = {r["doc_id"]: r for r in licenses.scan(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert len(got) == len(rows)
        for k, text, *_ in rows:
            assert got[k]["base_labels"] == ",".join(sorted(label for label, words in phrases.items() if words in text)), text


def test_added_tokens_are_those_of_the_tokenizer(spark):
    made_up = ["<|endoftext|>", "a <|endoftext|>, b", "end<|endoftext|>\n\n <|endoftext|>x", "<|endoftext", "plain text."]
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert [ids + b"\2\0\0\0" for ids in encoder.encode(made_up)] == [ids_of(text, 2).tobytes() for text in made_up]
    with pytest.raises(ValueError, match="width=4"):
        token_files.narrow(np.array([1, 65_536], "<u4").tobytes(), 2)


def test_packing(docs, empty, texts):
    rows = packing.pack_documents(docs, size=256).collect()
    found, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        found[r["doc_id"]][r["start"]] = bytes(r["ids"])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for k, text in texts.items():
        assert b"".join(v for _, v in sorted(found[k].items())) == ids_of(text, 2).tobytes()
    for parts in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(parts)))
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(empty).count() == 0


def test_plan_holds_the_histogram():
    lengths = np.random.default_rng(1).integers(1, 257, 5000)
    histogram, used = np.bincount(lengths, minlength=257), np.zeros(257, int)
    plan = packing.plan(histogram)
    for parts, times in plan:
        assert sum(parts) <= 256
        np.add.at(used, list(parts), times)
    assert (used == histogram).all()
    assert sum(times for _, times in plan) <= 1.01 * lengths.sum() / 256 + 1


@pytest.mark.parametrize("times", [1, 50])
def test_patterns_need_no_more_sequences_than_best_fit(spark, sf001, times):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = packing.pieces(spark.read.parquet(f"{sf001}/documents.parquet"), tokenizer, digest=True).select("length").toPandas()
    histogram = np.bincount(found["length"], minlength=1025) * times
    sequences = lambda groups: sum(n for _, n in groups)
    assert sequences(packing.plan(histogram)) <= sequences(packing._best_fit(histogram))


def test_line_dedup(docs, empty, texts):
    rows = {r["row"]["doc_id"]: r for r in line_dedup.drop_common_lines(docs).collect()}
    assert set(rows) == set(texts)
    for k in range(20, 25):  # the upper-case line repeats; the numbered one is never the same
        assert rows[k]["text"] == f"{k - 20} {FOOTER}\nline {k - 20}\n" and rows[k]["n_dropped"] == 1
    assert rows[25]["text"] == texts[25] and rows[4]["text"] == "" and rows[4]["n_lines"] == 1
    assert line_dedup.replace_common_lines(docs).columns == docs.columns
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_line_runs_are_compacted(spark):
    runs = line_dedup.LineRuns(spark, work_dir(spark, "runs"), min_docs=3)
    for first in range(90, 0, -10):
        runs.add(spark.range(first, first + 2).selectExpr("id AS doc_id", "cast('line' AS binary) AS line"))
    assert len(runs.levels[0]) < line_dedup.FANOUT and len(runs.levels) > 1
    row = runs.lines().first()
    assert row["last_doc"] == 91 and row["n_docs"] >= 3


def test_token_files(spark, docs, empty, texts):
    path = work_dir(spark, "token-test")
    token_files.write(docs, path)
    rows = sorted(token_files.read(spark, path, digest=True).collect())
    start = 0
    for r, (k, text) in zip(rows, sorted(texts.items()), strict=True):
        ids = ids_of(text, 0)
        assert tuple(r) == (k, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    path = work_dir(spark, "token-test")
    token_files.write(empty, path)
    assert token_files.read(spark, path).count() == 0


def shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates(docs, empty, texts):
    rows = {r["doc_id"]: r for r in near_duplicates.group(docs, words=4).collect()}
    assert {k: r["component_id"] for k, r in rows.items() if k < 12} == {
        1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10, 11: 11}
    assert all(rows[k]["n_shingles"] == len(shingles(v, 4)) for k, v in texts.items())
    kept = near_duplicates.keep_one(docs, words=4)
    assert kept.columns == docs.columns and kept.where("doc_id in (2, 3, 8)").count() == 0
    assert near_duplicates.group(empty).count() == 0


def test_large_group_of_near_copies(spark):
    """Made-up copies of one text, each with its own word changed: more than a small node holds."""
    words = PROSE.split()
    copies = [(0, PROSE)] + [(k, " ".join([*words[:k], "new", *words[k + 1:]])) for k in range(1, 75)]
    found = near_duplicates.group(spark.createDataFrame(copies, "doc_id long, text string"), words=5)
    assert {r["component_id"] for r in found.collect()} == {0}


def test_links_between_members_of_a_large_node(spark):
    """Made-up copies around one text, and pairs of which only one half is similar to it."""
    words = [f"{w}{k}" for k in range(8) for w in PROSE.split()]
    copies = [(k, " ".join([*words[:k], "new", *words[k + 1:]])) for k in range(40)]
    for k in range(12):
        near = [f"part{k}-{i}" if i < 50 else w for i, w in enumerate(words)]
        far = [f"more{k}-{i}" if i >= len(words) - 50 else w for i, w in enumerate(near)]
        copies += [(100 + k, " ".join(near)), (200 + k, " ".join(far))]
    sets = {k: shingles(v, 5) for k, v in copies}
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    assert alike(0, 100) >= 0.8 and alike(100, 200) >= 0.8 and alike(0, 200) < 0.8
    found = near_duplicates.group(spark.createDataFrame(copies, "doc_id long, text string"), words=5)
    assert {r["component_id"] for r in found.collect()} == {0}


def test_crowded_nodes_branch_on(spark):
    """Made-up texts that share three fifths of their shingles, each with one near copy."""
    shared = " ".join(f"{w}{k}" for k in range(3) for w in PROSE.split())
    rows = []
    for k in range(150):
        own = [f"own{k}-{i}" for i in range(50)]
        rows += [(k, f"{shared} {' '.join(own)}"), (1000 + k, f"{shared} {' '.join([*own[:-9], 'x'])}")]
    found = near_duplicates.group(spark.createDataFrame(rows, "doc_id long, text string"), words=5)
    groups = {r["doc_id"]: r["component_id"] for r in found.collect()}
    assert all(groups[k] == k for k in range(150))
    assert sum(groups[1000 + k] == k for k in range(150)) >= 147


def test_similar_sets_meet_at_every_level():
    """Random sets with a similarity of exactly four fifths, in the trees of each level alone."""
    random = np.random.default_rng(1)
    pairs = [(x[:180], np.delete(x, slice(160, 180))) for x in random.integers(0, 1 << 63, (2000, 200), np.uint64)]
    for level in range(4):
        roots, factors = near_duplicates.plant(level, 80)
        nodes = lambda x: near_duplicates.nodes_of(near_duplicates.minwise(x, factors), roots)
        assert sum(not (nodes(a) == nodes(b)).any() for a, b in pairs) <= 6


def test_prints_leave_similar_pairs_in(spark):
    """Random sets with a similarity of exactly four fifths."""
    sets = np.random.default_rng(2).integers(0, 1 << 63, (6000, 200), np.uint64)
    marks = lambda x: near_duplicates.fingerprint(near_duplicates.minwise(x, near_duplicates._PRINT_FACTORS)).tolist()
    rows = [(180, marks(x[:180]), [(7, 180, marks(np.delete(x, slice(160, 180))))]) for x in sets]
    pairs = spark.createDataFrame(rows, "n long, print array<long>, others array<struct<id: long, n: long, print: array<long>>>")
    found = near_duplicates.plausible(F.col("others"), 80, lambda other: F.lit(True))
    assert pairs.where(F.size(found) == 1).count() >= len(rows) - 2


def test_crowded_nodes_over_several_levels(spark, monkeypatch):
    """Made-up texts that share most of their shingles, each with one near copy; few strays are many here."""
    levels = []
    next_nodes = near_duplicates._next_nodes
    monkeypatch.setattr(near_duplicates, "_next_nodes", lambda *a: levels.append(a[3]) or next_nodes(*a))
    monkeypatch.setattr(near_duplicates, "PIVOTS", 2)
    shared = [f"{w}{k}" for k in range(3) for w in PROSE.split()]
    rows = []
    for k in range(200):
        own = [f"own{k}-{i}" for i in range(50)]
        rows += [(k, " ".join(shared + own)),
                 (1000 + k, " ".join([*shared[:-25], *(f"new{k}-{i}" for i in range(25)), *own]))]
    found = near_duplicates.group(spark.createDataFrame(rows, "doc_id long, text string"), words=5, few_strays=8)
    groups = {r["doc_id"]: r["component_id"] for r in found.collect()}
    assert levels[:2] == [1, 2]
    assert all(groups[k] == k for k in range(200))
    assert sum(groups[1000 + k] == k for k in range(200)) >= 199


def test_decontamination(spark, docs, empty):
    part = " ".join(PROSE.split()[10:30])
    items = spark.createDataFrame([(1, part), (2, part + " something else entirely that is in no document at all"),
                                   (3, None), (4, "few words"), (5, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_items(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (7, 4), (8, 4)}
    assert decontaminate.drop_contaminated(docs, items).columns == docs.columns
    assert decontaminate.find_items(empty, items).count() == 0
    assert decontaminate.find_items(docs, items.limit(0)).count() == 0


def test_short_items_inside_documents(spark):
    """Made-up items of fewer words than a shingle, next to a longer one."""
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, f"{PROSE} Blue  whale {PROSE}"), (2, "whale blue and more words than five"),
                                  (3, "blue whale"), (4, "a whale"), (5, PROSE)], schema)
    items = spark.createDataFrame([(1, "blue whale"), (2, "whale"), (3, PROSE)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_items(docs, items).collect()}
    assert found == {(1, 1), (3, 1), (1, 2), (2, 2), (3, 2), (4, 2), (1, 3), (5, 3)}


def test_kept_text_digest(docs, texts):
    row = line_dedup.drop_common_lines(docs).where("row.doc_id = 1").first()
    assert hashlib.sha256(row["text"].encode()).digest() == hashlib.sha256(texts[1].encode()).digest()
