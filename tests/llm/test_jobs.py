"""The corpus jobs over tables with nulls and repeated rows, against plain Python."""

import hashlib
import itertools
import re
from collections import Counter, defaultdict

import pytest

from spokewise.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = " \t\n\v\f\r"


def lower(text):
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows(spark, odd):
    """(doc_id, text) of every row, repeated ones included."""
    return [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]


def assert_equal(found, columns, expected):
    got, want = Counter(tuple(r) for r in found.select(*columns).collect()), Counter(expected)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def measures(doc_id, text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    n = len(words)
    return (doc_id, n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated), n < 50 or 100 * len(repeated) > 50 * n)


def test_quality_measures(spark, odd, rows):
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = queries.quality_verdicts(spark, odd)
    assert_equal(found, columns, [measures(*row) for row in rows])
    assert found.where("base_failed AND kept").isEmpty()


def notices(doc_id, text):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    places = [(i, label) for label, phrase in phrases.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_license_phrases(spark, odd, rows):
    columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
    found = queries.license_notices(spark, odd)
    assert_equal(found, columns, [notices(*row) for row in rows])
    assert found.where("NOT score BETWEEN 0 AND 1").isEmpty()


def test_common_lines(spark, odd, rows):
    key = lambda line: lower(line.strip(BLANKS))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    common = {k: max(ids) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if common.get(key(line), doc_id) == doc_id]
        expected.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert any(dropped for _, _, dropped, _ in expected)
    assert_equal(queries.lines_deduplicated(spark, odd), ["doc_id", "n_lines", "n_dropped", "kept_sha256"], expected)


def test_near_duplicate_components(spark, odd, rows):
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall(lower(text))
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    holders, shared = defaultdict(list), Counter()
    for doc_id in sorted(sets):
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    for ids in holders.values():
        shared.update(itertools.combinations(ids, 2))
    least = {doc_id: doc_id for doc_id in sets}
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n)]
    changed = bool(links)
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    assert links
    found = queries.near_duplicate_groups(spark, odd).select("doc_id", "n_shingles", "component_id").distinct()
    assert_equal(found, found.columns, [(k, len(v), least[k]) for k, v in sets.items()])


def test_url_rules(spark, odd):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    expected = []
    for page_id, url in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect():
        found = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.DOTALL)
        host, path = (lower(found[1]), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, verdict) for h, p, verdict in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        expected.append((page_id, host, path, *(max(fits)[1:] if fits else (None, None))))
    found = queries.url_verdicts(spark, odd)
    by_rule = found.selectExpr("page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict")
    assert_equal(by_rule, by_rule.columns, expected)
    assert found.where("verdict IS NULL OR verdict NOT IN ('allow', 'block')").isEmpty()
