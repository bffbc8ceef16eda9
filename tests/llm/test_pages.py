"""Page texts and web archives. All pages are made up for the tests."""

import gzip
from hashlib import sha256
from itertools import product

import pytest

from ledgerweave.llm import pages, warc
from ledgerweave.llm.layouts import labelled_pages

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul></nav>
<div class="cookie-banner"><p>We use cookies on this site.</p></div>
<article><h1>Tom &amp; Ann</h1><p>First   <b>bold</b>
line.<p>Second line with a <a href="/x">link</a> in it.<script>var a = "</p>";</script></article>
<aside class="sidebar">More stories for you</aside><div class="comments"><p>Great article, thanks!</p></div>
<form><label>Name</label><input></form><footer>&copy; Site</footer></body></html>"""


@pytest.fixture(scope="module")
def site(spark):
    long = "<article>" + "<p>Some text here.</p>" * 5000 + "</article>"
    rows = [(1, "http://www.b.example/x?q=1#f", PAGE), (2, "http://a.example/", PAGE), (3, None, None), (4, "", ""),
            (5, "http://[broken", "short"), (6, "http://a.example/", "short"), (7, "http://a.example/é", long),
            (8, "x", "<" * 500), (9, "x", "<div>" * 3000 + "deep")]
    return spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, text string")


def test_main_text(site):
    got = {r.page_id: r for r in pages.extract_text(site).collect()}
    assert got[1].text == got[2].text == "Tom & Ann\nFirst bold line.\nSecond line with a link in it."
    assert got[1].n_chars == len(got[1].text)
    assert got[3].text == got[4].text == ""
    assert got[7].text.count("\n") == 4999
    assert len(got) == 9


@pytest.mark.parametrize("inside", ["<table>" + "<tr><td>cell<td><p>cell" * 300 + "</table>", "<b>" * 300 + "cell",
                                    "<div><i>" * 300 + "cell" + "</div>" * 300])
def test_end_tags_find_their_element_at_any_depth(inside):
    found = pages.blocks(f"<main><div hidden>{inside}</div><section class=comments>{inside}</section><p>After</main>End")
    assert [b.text for b in found if b.text != "cell"] == ["After", "End"]
    assert found[-2].above == {"<main>", "<p>"} and found[-1].above == set()


def test_a_row_ends_the_open_cell_of_its_own_table():
    found = pages.blocks("<table><tr><td>a<table><tr><th>b<tr><td>c</table>d<tr class=x hidden><td>e<tr><td>f</table>")
    assert [b.text for b in found] == ["a", "b", "c", "d", "f"]
    assert found[-1].above == {"<table>", "<tr>", "<td>"}


def test_blocks_of_new_layouts_are_labelled_right():
    field = pages.train(labelled_pages())
    right = total = 0
    for html, text in labelled_pages(200, seed=77):
        found, main = pages.blocks(html), set(text.split("\n"))
        right += sum((b.text in main) == label for b, label in zip(found, field.labels(found)))
        total += len(found)
    assert right / total > 0.96


def test_archives_round_trip(spark, site):
    runs = warc.write_archives(site)
    history = warc.capture_history(runs).collect()
    assert [(h.url_key, h.captured, h.page_id) for h in history] == sorted((h.url_key, h.captured, h.page_id) for h in history)
    got = {r.page_id: r for r in warc.read_records(warc.capture_history(runs)).collect()}
    for row in site.collect():
        payload = (row.html or "").encode()
        assert (got[row.page_id].payload_bytes, got[row.page_id].payload_digest) == (len(payload), sha256(payload).hexdigest())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: 1}
    assert warc.read_records(warc.capture_history(warc.write_archives(site.limit(0)))).collect() == []


def test_places_in_the_history_of_a_url(spark):
    urls = ["http://a.example/", "http://hot.example/", "http://hot.example/", "http://z.example/x"]
    rows = [(i, urls[i % 4], f"page {i % 7}" * 20, f"2026-01-{1 + i * 7 % 28:02}T00:00:00Z") for i in range(60)]
    rows.append((60, None, None, None))
    rows += rows[1:2]  # a repeated row is a capture of its own
    df = spark.createDataFrame(rows, "page_id long, url string, html string, taken string").repartition(3)
    history = warc.capture_history(warc.write_archives(df, time_col="taken"), most=5)
    assert history.rdd.getNumPartitions() > 5
    order, want = sorted((warc.url_key(u), t or "1970-01-01T00:00:00Z", i) for i, u, _, t in rows), []
    for entry in order:
        want.append((*entry, 1 + sum(w[0] == entry[0] for w in want)))
    assert [(h.url_key, h.captured, h.page_id, h.capture) for h in history.collect()] == want
    assert sorted((r.url_key, r.captured, r.page_id, r.capture) for r in warc.read_records(history).collect()) == want


def test_records_are_gzip_members():
    raw = gzip.decompress(warc.record(1, "http://a.example/", "2026-01-01T00:00:00Z", b"x\r\n\r\ny", "d", None)).decode()
    assert raw.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and raw.endswith("x\r\n\r\ny\r\n\r\n")


@pytest.mark.parametrize("runs", [[], [[]], [[1]], [[1, 3], [2]], [[], [5, 5], [5]], [[i, i + 7] for i in range(9)]])
def test_loser_tree(runs):
    assert list(warc.LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_url_keys():
    assert warc.url_key("https://www.News.example.com/A?b=C#d") == "com,example,news)/a?b=c"
    assert warc.url_key(None) == ")/"


def test_only_elements_that_are_not_shown_lose_their_text():
    html = """<main><nav><svg class="icon"/></nav><p>See <a title="The hidden cost of cars" href=/a>cars</a> and
        <a data-hidden=1 href=x>boats</a></p><title-card>A card</title-card><svg viewBox="0 0 1 1"><title>t</title><path d="M0"/><text>no</text></svg>
        <section data-note='display: none'><p>Shown</section><p HIDDEN>gone</p><p style="color:red;display:none">gone</p><p hidden="">gone
        <template><p>gone</p></template><noscript><img src=x>gone</noscript><svg><g><p>After a drawing without end</p></main>"""
    assert [b.text for b in pages.blocks(html)] == ["See cars and boats", "A card", "Shown", "After a drawing without end"]


def test_labels_are_the_likeliest_of_all():
    """Viterbi's labels against every labelling of short pages, with the weights learnt from composed pages."""
    field = pages.train(labelled_pages())

    def score(features, labels):
        total = field.first if labels[0] else 0.0
        for i, (f, label) in enumerate(zip(features, labels)):
            total += sum(field.weight.get(x, 0.0) for x in f) if label else 0.0
            total += field.follow[labels[i - 1]][label] if i else 0.0
        return total

    for html, _ in labelled_pages(40, seed=5):
        page = pages.blocks(html)[:9]
        features = pages.traits(page)
        best = max(score(features, c) for c in product((0, 1), repeat=len(page)))
        assert score(features, [int(x) for x in field.labels(page)]) == pytest.approx(best)
