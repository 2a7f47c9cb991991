"""Page operators on small made-up pages, odd ones included."""

import base64
import hashlib

import pytest

from spokewise.llm import html_text, url_filter, warc
from spokewise.session import work_dir

SCHEMA = "page_id long, url string, html string, host string, text string"  # two names clash


def pages(spark, rows):
    return spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)


def test_html_text(spark):
    article = "<article><h1>A &amp; B</h1><p>One  two<br>three<p>Four <b>five</b></article>"
    around = "<nav><a href='/'>Menu of links</a></nav>{}<div class='comments'><p>Me too</p></div><footer>End</footer>"
    made_up = [(1, "http://a/1", f"<html><body>{around.format(article)}"), (2, None, None), (3, "http://a/3", ""),
               (4, "http://a/4", "<div>no article <script>var x = '</p>'</script>here</div>")]
    got = {r["page_id"]: r["text"] for r in html_text.extract(pages(spark, made_up)).collect()}
    assert got == {1: "A & B\nOne two three\nFour five", 2: "", 3: "", 4: "no article here"}
    assert html_text.extract(pages(spark, made_up).limit(0)).count() == 0


ARTICLE = "<p>The first made-up paragraph of an article.</p><p>And a second one.</p>"


@pytest.mark.parametrize("html", [
    f"<body><div class='has-sidebar'><article>{ARTICLE}</article><aside>More</aside></div>",
    f"<body><main class='post share-enabled'>{ARTICLE}</main>",
    f"<body><article class='ad-free'>{ARTICLE}</article>",
    f"<body><form action='/'><input name='state'><article>{ARTICLE}</article></form>",
    f"<html><head><title>Title</title><meta charset='utf-8'><body><article>{ARTICLE}</article>",
    f"<body><div class='site-menu'><a>One</a></div><article>{ARTICLE}</article><div class='comments'><article class='comment'>Me</article></div>",
    f"<body><article>{ARTICLE.replace('first', 'first<span class=ad> Buy <b>now</b></span>')}<span class='comment'>Me too</span></article>",
])
def test_articles_in_common_markup(html):
    found = html_text.blocks(html)
    assert html_text.text_under(found, None) == "The first made-up paragraph of an article.\nAnd a second one."


def test_url_filter(spark):
    hosts = [f"{a}{b}.example.com" for a in ("garden", "music", "river", "school") for b in "abcdefghij"]
    bad = [f"{a}-{b}.example.com" for a in ("casino", "pills") for b in ("win", "now", "top", "best")]
    rows = [(k, f"https://{h}/en/{k}", None) for k, h in enumerate((hosts + bad) * 12)]
    rows += [(8000 + k, f"https://files{k % 7}.example.com/{'casino' if k % 9 == 0 else 'music'}/free-{k}", None) for k in range(180)]
    bad = [*bad, "/casino/"]
    rows += [(9001, None, None), (9002, "no scheme", None), (9003, "http://A.Example.NET/en/x?q", None),
             (9004, "http://b.net/", None), (9005, "http://net", None)]
    got = {r["page_id"]: r for r in url_filter.judge(pages(spark, rows)).collect()}
    wrong = sum((got[k]["verdict"] == "block") != any(b in url for b in bad) for k, url, _ in rows[:-5])
    assert wrong <= 0.02 * len(rows)
    assert got[9001]["host"] == got[9002]["path"] == "" and got[9001]["verdict"] == "allow"
    assert (got[9003]["host"], got[9003]["rule"]) == ("a.example.net", "example.net/en/")
    assert (got[9004]["rule"], got[9005]["rule"]) == ("net/", None)
    assert url_filter.judge(pages(spark, rows).limit(0)).count() == 0


def test_archives_round_trip(spark):
    marker = "payload with \r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n inside é"
    made_up = {1: "same", 2: "same", 3: None, 4: "", 5: marker, 6: "long é " * 500}
    path = work_dir(spark, "warc-test")
    warc.write(pages(spark, [(k, f"http://a/{k}", v) for k, v in made_up.items()]), path,
               segment_bytes=700, chunk_bytes=90)
    page = lambda record_id: int(record_id.split(":")[2])
    got = {page(r["record_id"]): r for r in warc.read(spark, path).collect()}
    assert {k: page(r["refers_to"]) for k, r in got.items() if r["refers_to"]} == {1: 2, 3: 4}
    assert all(got[k]["refers_to"] == got[page(got[k]["refers_to"])]["record_id"] for k in (1, 3))
    for k, text in made_up.items():
        payload = (text or "").encode()
        assert got[k]["complete"] and got[k]["payload_bytes"] == len(payload)
        assert got[k]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert k in (1, 3) or bytes(got[k]["payload"]) == payload
    lost = warc.read_records(spark, path).where("segment is null or segment != 3")
    assert [page(r["record_id"]) for r in warc.reassemble(lost).where("not complete").collect()] == [6]
    path = work_dir(spark, "warc-test")
    warc.write(pages(spark, [(1, "", "")]).limit(0), path)
    assert warc.read(spark, path).count() == 0


def test_repeated_page_ids_lose_nothing(spark):
    long, other = "long " * 900, "other " * 900
    rows = [(1, "http://a", long), (1, "http://a", long), (2, "http://b", long), (2, "http://b", other), (3, "http://c", "x"), (3, "http://c", "x")]
    for min_bytes, stored in ((0, [long, other, "x"]), (10_000, [long] * 3 + [other, "x", "x"])):
        path = work_dir(spark, "warc-test")
        warc.write(pages(spark, rows), path, min_revisit_bytes=min_bytes, segment_bytes=700)
        got = warc.read(spark, path).collect()
        assert len(got) == len({r["record_id"] for r in got}) == 6 and all(r["complete"] for r in got)
        assert sorted(bytes(r["payload"]).decode() for r in got if r["payload"] is not None) == sorted(stored)
        assert {r["refers_to"] for r in got} - {None} <= {r["record_id"] for r in got if r["record_type"] == "response"}
