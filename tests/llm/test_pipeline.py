"""The corpus pipeline over a small made-up folder and over tables with nulls and repeated rows."""

import os

from tokenizers import Tokenizer

import corpus_pipeline

SYLLABLES = "ba ce di fo gu ha je ki lo mu".split()


def prose(k, n=150):
    """Made-up prose of ``n`` words that no other ``k`` shares a shingle with."""
    name = "".join(SYLLABLES[int(c)] for c in str(k))
    words = [f"{SYLLABLES[i % 10]}{SYLLABLES[i // 10 % 10]}{name}" if i % 3 else "the" for i in range(n)]
    return " ".join(words) + "."


def test_stages_take_effect(spark, scratch):
    item = " ".join(prose(77).split()[:40])
    texts = {k: prose(k) for k in range(1, 9)}
    texts |= {11: texts[1], 12: texts[2].replace("the", "a", 1), 13: f"{prose(13)} {item} {prose(14)}",
              14: "too short", 15: None, 16: ""}
    rows = [(k, text, "en", "made-up", len(text or ""), "?") for k, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, piece string") \
        .write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    ids = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids[p["doc_id"]] = ids.get(p["doc_id"], b"") + bytes(p["ids"])
    assert len(ids) == 8 and {k % 10 for k in ids} == set(range(1, 9))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for k, found in ids.items():
        numbers = [int.from_bytes(found[i:i + 4], "little") for i in range(0, len(found), 4)]
        assert numbers[:-1] == tokenizer.encode(texts[k], add_special_tokens=False).ids


def test_odd_rows(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    given = spark.read.parquet(f"{odd}/documents.parquet")
    assert packed.count() > 0
    assert packed.join(given, "doc_id", "left_anti").isEmpty()
