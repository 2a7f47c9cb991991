"""Exact duplicates, periodic runs and collocations against plain counts over small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spokewise.llm import collocations, exact_duplicates, queries, repetition

SCHEMA = "doc_id long, text string, lang string, digest string, n int"  # two names clash with results


def table(spark, rows):
    return spark.createDataFrame([(k, text, lang, "?", 0) for k, text, lang in rows], SCHEMA).repartition(3)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


# -- equal texts -------------------------------------------------------------

def expected_groups(rows):
    ids = defaultdict(list)
    for k, text, *_ in rows:
        ids[lower(text)].append(k)
    return Counter((k, max(ids[lower(text)]), len(ids[lower(text)]), k == max(ids[lower(text)]),
                    hashlib.sha256(lower(text).encode()).hexdigest()) for k, text, *_ in rows)


@pytest.fixture(scope="module")
def copies():
    """Made-up copies: one text in a third of all rows, others that differ in case or not at all."""
    rows = [(k, "Hot Text" if k % 2 else "hot text", "en") for k in range(700)]
    rows += [(1000 + k, f"text {k // 2} É" if k % 4 else f"TEXT {k // 2} É", "en") for k in range(1300)]
    return rows + [(5000, None, None), (5001, "", "en"), (5002, "É", "fr"), (5003, "é", "fr"),
                   (5004, "long " * 40_000, "en"), (5005, "Long " * 40_000, "en"), (5006, "twice", "en"), (5006, "twice", "en")]


def test_equal_texts(spark, copies):
    found = exact_duplicates.group(table(spark, copies))
    assert Counter(map(tuple, found.collect())) == expected_groups(copies)


def test_equal_digests_of_different_texts(spark, copies):
    found = exact_duplicates.group(table(spark, copies), digest=F.length).drop("digest")
    assert Counter(map(tuple, found.collect())) == Counter(
        row[:4] for row, n in expected_groups(copies).items() for _ in range(n))


def test_one_row_of_each_text_stays(spark, copies):
    docs = table(spark, copies)
    kept = exact_duplicates.keep_last(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({row[1] for row in expected_groups(copies)})


def test_null_ids_and_empty_tables(spark):
    docs = table(spark, [(None, "a", "en"), (3, "a", "en"), (None, "b", "en")])
    found = {tuple(r)[:4] for r in exact_duplicates.group(docs).collect()}
    assert found == {(None, 3, 2, False), (3, 3, 2, True), (None, None, 1, True)}
    assert exact_duplicates.group(docs.limit(0)).count() == exact_duplicates.keep_last(docs.limit(0)).count() == 0


# -- periodic runs -----------------------------------------------------------

def plain_runs(words, min_length, min_repeats):
    """Every run, by comparing the words with themselves at each distance."""
    runs = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for end in range(len(words) - period + 1):
            if end == len(words) - period or words[end] != words[end + period]:
                length = end - start + period
                if end > start and length >= max(min_length, min_repeats * period):
                    runs.setdefault((start, length), period)
                start = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def test_runs_equal_those_of_a_plain_search():
    dice = random.Random(5)
    for _ in range(1500):
        words = [dice.randrange(dice.choice([1, 2, 3, 5])) for _ in range(dice.randrange(90))]
        if len(words) > 5 and dice.random() < 0.6:
            at = dice.randrange(len(words))
            period = 1 + (len(words) - at) // dice.randrange(3, 9)
            words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
        for limits in ((24, 3), (6, 3), (4, 2), (10, 4)):
            assert repetition.find_runs(words, *limits) == plain_runs(words, *limits)


def test_runs_of_documents(spark):
    """Made-up texts with one, two and no runs, and one of 200,000 equal words."""
    rows = [(1, "start " + "a b\tc " * 9 + "end", "en"), (2, "x " * 30 + "y z " * 20, "en"), (3, None, "en"), (4, " \n", "en"),
            (5, "too few " * 3, "en"), (6, "echo " * 200_000, "en"), (None, "no id", None)]
    found = repetition.periodic_runs(table(spark, rows))
    got = {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["collapsed"]) for r in found.collect()}
    assert got == {1: ([(1, 27, 3)], "start a b c end"), 2: ([(0, 30, 1), (30, 40, 2)], "x y z"), 3: ([], ""), 4: ([], ""),
                   5: ([], "too few too few too few"), 6: ([(0, 200_000, 1)], "echo"), None: ([], "no id")}
    figures = {r["doc_id"]: r for r in repetition.summarise(found).collect()}
    assert tuple(figures[2])[:6] == (2, 2, 0, 30, 1, 30_000) and tuple(figures[3])[:6] == (3, 0, None, None, None, None)
    assert figures[2]["runs_sha256"] == hashlib.sha256(b"0,30,1\n30,40,2\n").hexdigest()
    assert figures[3]["runs_sha256"] == figures[3]["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert repetition.summarise(repetition.periodic_runs(table(spark, rows).limit(0))).count() == 0


# -- collocations ------------------------------------------------------------

def plain_collocations(rows, top, min_count):
    """The same phrases from one count of everything."""
    found, words_of = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            words_of[lang or "und"] += len(words)
            for size in range(1, 5):
                found[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    result = []
    for lang, f in found.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in phrases.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                longer[part] = max(longer[part], a)
        scored = []
        for p, a in phrases.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * longer[p] < 80 * a:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, words_of[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def chatter():
    """Made-up texts of few words, one phrase in all of them, in two languages and none."""
    dice = random.Random(7)
    words = ["Salt", "pepper", "and", "the", "été", "a", "\U0001d518", "￮", "of", "x#1"]
    text = lambda: "".join(dice.choice(words) + dice.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(80))
    rows = [(k, f"{text()} the very same phrase {text()}", dice.choice(["en", "fr", None])) for k in range(300)]
    return rows + [(900, None, "en"), (901, "", "en"), (902, " .,\n", "de"), (903, "echo " * 30_000, "en")]


@pytest.mark.parametrize("range_paths", [1_000_000, 40])
def test_collocations(spark, chatter, monkeypatch, range_paths):
    """In one range of prefixes, and in so many that frequent phrases span several."""
    monkeypatch.setattr(collocations, "RANGE_PATHS", range_paths)
    found = collocations.mine(table(spark, chatter), top=150, min_count=12)
    assert sorted(map(tuple, found.collect())) == plain_collocations(chatter, 150, 12)


def test_no_collocations(spark, chatter):
    docs = table(spark, chatter)
    assert collocations.mine(docs.limit(0)).count() == 0
    assert collocations.mine(docs.where("doc_id between 900 and 902")).count() == 0


def test_automata_keep_all_sequences():
    counts = collocations.count_sequences(["a b a b. c", "b a"])
    again = collocations.from_automaton(collocations.to_automaton(counts))
    spell = lambda c: Counter({tuple(c.words[k] for k in path): n for path, n in zip(c.paths.T.tolist(), c.weights.tolist())})
    assert spell(again) == spell(counts) and spell(counts)[b"b", b"a", b".", b"."] == 1
    both = collocations.unite([collocations.to_automaton(counts)] * 2)
    assert spell(both) == Counter({path: 2 * n for path, n in spell(counts).items()})


def test_given_documents(spark, sf0001):
    """Both queries over the staged documents."""
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang").collect()]
    assert Counter(map(tuple, queries.exact_duplicate_groups(spark, sf0001).collect())) == expected_groups(rows)
    assert sorted(map(tuple, queries.phrase_collocations(spark, sf0001).collect())) == plain_collocations(rows, 2000, 30)
