"""Captured pages, liveness and the polygon street search on hand-built inputs."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa

from flatwatch.operators import  pages
from helpers import rows_of

AT = datetime(2024, 1, 30)


def cap(capture_id, kind, body, portal="krovy", url="https://www.krovy-reality.example/nabidky?strana=0",
        crawl_id=1, page_no=0):
    return {"capture_id": capture_id, "crawl_id": crawl_id, "portal": portal, "kind": kind, "page_no": page_no,
            "url": url, "content_type": "text/html", "body": body, "fetched_at": AT}


def test_links_skip_scripts_and_resolve(spark):
    body = ("<html><script>var a = \"<a href='https://www.krovy-reality.example/nabidka/s'>\";</script>"
            "<!-- <a href=\"/nabidka/c\"> --><A HREF=\"/nabidka/1?x=1&amp;y=2\">x</A>"
            "<a class=\"c\" href='#top'>t</a><a href=\"https://www.krovy-reality.example/nabidka/2\">"
            "<a data-href=\"/nope\">n</a></html>")
    df = rows_of(spark, "captured_pages", [cap(1, "search", body)])
    links = [(r.position, r.href) for r in pages.extract_links(df).orderBy("position").collect()]
    assert links == [(1, "https://www.krovy-reality.example/nabidka/1?x=1&y=2"),
                     (2, "https://www.krovy-reality.example/nabidky?strana=0#top"),
                     (3, "https://www.krovy-reality.example/nabidka/2")]
    kept = [r.url for r in pages.filter_listing_links(pages.extract_links(df)).collect()]
    assert len(kept) == 2


def test_links_are_decoded_once(spark):
    links = pages.filter_listing_links(pages.extract_links(rows_of(spark, "captured_pages", [cap(1, "search", "")])))
    plan = spark._jvm.PythonSQLUtils.explainString(links._jdf.queryExecution(), "simple")
    assert plan.count("ArrowEvalPython") == 1


def test_pages_are_parsed_a_few_at_a_time(monkeypatch):
    parse, parsed, n = pages.html.parse, [], 2 * pages.PAGES_AT_ONCE + 1
    monkeypatch.setattr(pages.html, "parse", lambda body: parsed.append(body) or parse(body))
    batch = pa.RecordBatch.from_pydict({"capture_id": range(n), "portal": ["domeo"] * n, "url": ["u"] * n, "body": ["<h1>T</h1>"] * n})
    found = pages._parse_pages(iter([batch]))
    assert next(found).num_rows == len(parsed) == pages.PAGES_AT_ONCE
    assert sum(b.num_rows for b in found) == n - pages.PAGES_AT_ONCE


def test_table_rows_put_header_cells_first(spark):
    body = "<h2>T</h2><div class='price-big'>1 Kč</div><table><tr><td>a</td><th>b</th></tr><tr></tr></table>"
    df = rows_of(spark, "captured_pages", [cap(1, "detail", body)])
    assert [r.line for r in pages.flatten_html_tables(df).orderBy("row_no").collect()] == ["b | a", ""]
    fields = pages.extract_page_fields(df).first()
    assert fields.title == "T" and fields.parts == ["1 Kč", "b | a", ""]


def test_missing_required_element_rejects(spark):
    df = rows_of(spark, "captured_pages", [cap(1, "detail", "<h1>only a title</h1>", portal="realitka"),
                                           cap(2, "detail", None, portal="realitka")])
    out = {r.capture_id: r for r in pages.extract_page_fields(df).collect()}
    assert out[1].title is None and "detail-info" in out[1].error
    assert out[2].error == "no body"


def test_api_payload_rejects_numeric_price(spark):
    good = ('{"name": {"value": "Byt"}, "locality": {"value": "Polní"}, "price_czk": {"value": "5 000 000"}, '
            '"text": {"value": "pěkný"}, "meta_description": "m"}')
    bad = good.replace('"5 000 000"', "5000000")
    df = rows_of(spark, "captured_pages", [cap(1, "api", good, url="https://m.example/api/9"),
                                           cap(2, "api", bad, url="https://m.example/api/8"),
                                           cap(3, "api", '{"name": ', url="https://m.example/api/7")])
    out = {r.capture_id: r for r in pages.json_api_listings(df).collect()}
    assert out[1].ad_title == "Byt Polní" and out[1].ad_text == "Byt Polní 5 000 000Kč pěkný m" and out[1].ad_id == "9"
    assert out[2].ad_title is None and "price_czk" in out[2].error
    assert out[3].error == "invalid json"


def test_ratio_and_cutoff(spark):
    stored = rows_of(spark, "raw_ads", [
        {"listing_id": i, "source_portal": "bytnik", "listing_url": f"https://bytnik.example/nemovitosti-byty/{i}",
         "ad_title": "t", "ad_text": "x", "is_active": True, "ingested_at": AT} for i in range(19)])

    def page(n, links):
        body = "".join(f'<a href="https://bytnik.example/nemovitosti-byty/{i}">' for i in links)
        return cap(n, "search", body, portal="bytnik", page_no=n, url=f"https://bytnik.example/s?page={n}")

    caps = rows_of(spark, "captured_pages", [page(10, range(20)), page(11, []), page(12, range(19))])
    links = pages.filter_listing_links(pages.extract_links(caps))
    ratios = {r.capture_id: r for r in pages.seen_ratio(caps, links, stored).collect()}
    assert ratios[10].ratio == 0.95 and ratios[11].ratio == 1.0 and ratios[11].n_links == 0
    kept = sorted(r.capture_id for r in pages.crawl_cutoff(pages.seen_ratio(caps, links, stored)).collect())
    assert kept == [10, 11]


def _ring(points):
    return [{"lat": float(la), "lon": float(lo)} for lo, la in points]
