import re

from roomheat.functions.html import find_attribute_values
from roomheat.operators import listings as G
from roomheat.plans import listing_jobs as J

# Made-up directory page for the test: the right container, a nested anchor,
# a look-alike container and an escaped, single-quoted and repeated id.
PAGE = """<html><body>
<div class="hot"><a data-gid="5">hot list</a></div>
<div class="box-bd"><ul>
  <li><a data-gid="1">A<br></a></li>
  <li><a data-gid='22'>B</a><img src=x></li>
  <li><span><a data-gid="8">not a direct child</a></span></li>
  <li><a data-gid="&#51;3">escaped</a></li>
  <li><a data-gid="1">again</a></li>
  <li><a data-gid="x1">bad</a></li>
  <li><a href="/no-gid">none</a></li>
</ul></div>
<div class="box-bd clearfix"><ul><li><a data-gid="9">ad box</a></li></ul></div>
<div class="other"><ul><li><a data-gid="9">wrong container</a></li></ul></div>
</body></html>"""


def test_find_attribute_values():
    assert find_attribute_values(PAGE) == ["1", "22", "33", "1", "x1"]
    assert find_attribute_values(None) == []
    assert find_attribute_values("<div class='box-bd'><ul><li><a data-gid=7>") == ["7"]


def test_extract_and_expand(spark):
    pages = spark.createDataFrame(
        [(1, "u", None, 200, PAGE), (2, "u", None, 500, PAGE), (3, "u", None, 200, None)],
        "fetch_id bigint, url string, fetched_at timestamp_ntz, status int, html string")
    ids = G.extract_category_ids(pages)
    assert [(r.fetch_id, r.pos, r.gid) for r in ids.orderBy("pos").collect()] == [
        (1, 0, 1), (1, 1, 22), (1, 2, 33), (1, 3, 1), (1, 4, None)]
    pages_out = G.expand_listing_pages(ids)
    assert pages_out.count() == 4 * 29
    assert pages_out.where("gid = 1").count() == 58
    row = pages_out.where("gid = 22 AND page = 3").collect()[0]
    assert row.url == ("https://www.live.example/cache.php?m=LiveList&do=getLiveListByPage"
                       "&gameId=22&tagAll=0&page=3")


def _brute_force_ids(html):
    """Regex reading of the directory layout used by the stored pages."""
    m = re.search(r'<div class="box-bd">(.*?)</div>', html, re.S)
    if not m:
        return []
    out = []
    for li in re.findall(r"<li[^>]*>(.*?)</li>", m.group(1), re.S):
        a = re.match(r"\s*<a\b([^>]*)>", li)
        if a:
            g = re.search(r"""data-gid=(?:"([^"]*)"|'([^']*)')""", a.group(1))
            if g:
                out.append(g.group(1) if g.group(1) is not None else g.group(2))
    return out


def test_directory_pages_match_brute_force(spark, sf01):
    import html as H
    got = {}
    for r in J.extract_category_ids(spark, sf01).collect():
        got.setdefault(r.fetch_id, []).append((r.pos, r.gid))
    pages = spark.read.parquet(sf01 + "/directory_pages.parquet").collect()
    checked = 0
    for p in pages:
        if p.status != 200 or p.html is None:
            assert p.fetch_id not in got
            continue
        want = [int(x) if re.fullmatch(r"[+-]?[0-9]+", x) else None
                for x in (H.unescape(v) for v in _brute_force_ids(p.html))]
        assert [g for _, g in sorted(got.get(p.fetch_id, []))] == want, p.fetch_id
        checked += 1
    assert checked > 50


def test_directory_changes_match_brute_force(spark, sf01):
    pages = {p.fetch_id: p.fetched_at.date()
             for p in spark.read.parquet(sf01 + "/directory_pages.parquet").collect()}
    seen = {}
    for r in J.extract_category_ids(spark, sf01).collect():
        if r.gid is not None:
            seen.setdefault(r.gid, set()).add(r.fetch_id)
    want = {gid: (min(pages[f] for f in fs), max(pages[f] for f in fs),
                  len({pages[f] for f in fs}), len(fs)) for gid, fs in seen.items()}
    got = {r.gid: (r.first_day, r.last_day, r.n_days, r.n_fetches)
           for r in J.category_directory_changes(spark, sf01).collect()}
    assert got == want and got


def test_expand_listing_pages_on_stored_pages(spark, sf01):
    ids = J.extract_category_ids(spark, sf01)
    n_ids = ids.where("gid IS NOT NULL").count()
    pages = J.expand_listing_pages(spark, sf01)
    assert pages.count() == 29 * n_ids
    assert pages.select("fetch_id", "pos", "page").distinct().count() == 29 * n_ids
    for r in pages.where("page IN (1, 29)").limit(20).collect():
        assert r.url.endswith("gameId=%d&tagAll=0&page=%d" % (r.gid, r.page))


def test_unclosed_items_close_at_the_next_item():
    # Made-up directory markup with list items and links left open.
    page = '<div class="box-bd"><ul><li><a data-gid="1">A<li><a data-gid="2">B<a data-gid="3">C</ul></div>'
    assert find_attribute_values(page) == ["1", "2", "3"]


def test_a_page_is_read_past_unknown_sections():
    page = ('<div class="box-bd"><ul><li><a data-gid="1"></a></li></ul></div><![odd[ x ]]>'
            '<div class="box-bd"><ul><li><a data-gid="2"></a></li></ul></div>')
    assert find_attribute_values(page) == ["1", "2"]
