"""Archives and page text. Pages and damage are made up for the tests."""

import time
import gzip
import hashlib

import pytest

from marketlake.llm import html_text, warc


def _record(i: int) -> bytes:
    payload = b"page %d " % i * 9
    return warc.record(i, "http://a/ b", payload, hashlib.sha1(payload).hexdigest(), None, "2024-01-01T00:00:00Z")


def test_salvage_recovers_records_after_damage():
    members = [gzip.compress(_record(i), mtime=0) for i in range(5)]
    damaged = members[:2] + [members[2][:40] + b"\0\0\0" + members[2][43:]] + members[3:]
    found = list(warc.salvage(b"".join(damaged) + b"tail"))
    assert [f.record_id for f in found if not f.gap] == [f"<urn:page:{i}>" for i in (0, 1, 3, 4)]
    at = len(members[0] + members[1])
    assert [(f.offset, f.length) for f in found if f.gap] == [(at, len(members[2])), (sum(map(len, members)), 4)]
    plain = [_record(i) for i in range(4)]
    found = list(warc.salvage(plain[0] + plain[1].replace(b"page 1", b"page 9", 1) + plain[2] + plain[3][:-50]))
    assert [f.record_id for f in found if not f.gap] == ["<urn:page:0>", "<urn:page:2>"]
    assert list(warc.salvage(b"")) == []


def test_salvage_reads_on_inside_a_member():
    plain = [_record(i) for i in range(6)]
    ids = lambda found: [f.record_id and int(f.record_id[10:-1]) for f in found]
    bad = plain[2].replace(b"page 2", b"page 9", 1)
    found = list(warc.salvage(gzip.compress(b"".join([*plain[:2], bad, *plain[3:]]), mtime=0)))
    assert ids(found) == [0, 1, None, 3, 4, 5]
    assert (found[2].inner_offset, found[2].inner_length) == (len(plain[0] + plain[1]), len(bad))
    whole, last = gzip.compress(b"".join(plain), 0, mtime=0), gzip.compress(_record(7), mtime=0)
    cut = whole[: len(whole) - 50]
    found = list(warc.salvage(cut + last))
    assert ids(found) == [0, 1, 2, 3, 4, None, 7] and found[5].offset + found[5].length == len(cut)
    assert ids(warc.salvage(cut)) == [0, 1, 2, 3, 4, None]


def test_archives_round_trip_with_revisits(spark, tmp_path):
    long = "é" * 600
    pages = spark.createDataFrame([(1, "u", long), (2, None, long), (3, "u", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None)], "page_id long, url string, html string")
    warc.write_archives(warc.with_revisits(pages), f"{tmp_path}/w", per_file=2)
    got = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    old = ("revisit", "<urn:page:3>", 1200)
    assert got == {"<urn:page:1>": old, "<urn:page:2>": old, "<urn:page:3>": ("response", None, 1200), "<urn:page:4>": ("response", None, 5),
                   "<urn:page:5>": ("response", None, 5), "<urn:page:6>": ("response", None, 0)}


def test_page_text_layout():
    page = ("<title>t</title><h1>A &amp; B</h1><p>one <b>two</b><p class='hidden'>three<ul><li>x<li>y</ul><table><tr><th>Name<th>N<tr><td>long name<td>1</table>"
            "<p hidden>no<p style='display:none'>no<pre> k\n  v</pre>end<br>last<script>no</script>")
    assert html_text.page_text(page).split("\n") == ["A & B", "", "one two", "", "three", "", "- x", "- y", "", "Name       N", "long name  1", "", " k", "  v", "", "end", "last"]
    assert html_text.page_text(None) == "" == html_text.page_text("")
    assert html_text.page_text("<div>" * 5000 + "deep") == "deep"


def test_rows_keep_all_that_they_show():
    assert html_text.page_text("<table><tr><form><td>a</td><td>b</td></form></tr><tr>Total <b>of</b><td>5</td><i hidden>no</i></tr></table>").split("\n") == ["Total of", "a  b", "5"]


def test_deep_pages_keep_cells_and_hidden_elements():
    table = "<table><tr><td>a</td><td>b</td></tr></table><p hidden>no <b>no</b></p>end"
    assert html_text.page_text("<font>" * 3000 + table).split("\n") == ["a  b", "", "end"]
    for depth in range(90, 110):
        assert html_text.page_text("<div>" * depth + table).split() == ["a", "b", "end"]


# Pages made up for the test, broken on purpose.
@pytest.mark.parametrize("page", ["<a " * 300_000, '<a "<b \'' * 120_000, "<!" * 500_000, "<p><button>" + "<div>" * 200_000, "<table><tr><td>" * 60_000])
def test_long_malformed_pages_take_time_by_their_length(page):
    start = time.process_time()
    html_text.page_text(page)
    assert time.process_time() - start < 20


def test_tags_that_never_end_are_text():
    assert html_text.page_text('one <b>two</b> <a href="x>three <i>four</i>') == 'one two <a href="x>three four'
