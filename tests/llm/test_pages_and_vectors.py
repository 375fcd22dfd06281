"""Archives, page texts and vector searches on small made-up rows."""

import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import archives, neighbours
from ledgerflow.llm.archives import read_archives, salvage, write_archives
from ledgerflow.llm.extraction import Page, extract_main_text
from ledgerflow.llm.neighbours import near_duplicates
from ledgerflow.llm.topk import top_inner_products


def record(payload: bytes) -> bytes:
    digest = hashlib.sha256(payload).hexdigest().encode()
    return b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha256:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (digest, len(payload), payload)


def test_archive_round_trip(spark, workdir):
    long = "<p>é</p>\r\n" * 40
    pages = spark.createDataFrame([(3, "u", long), (1, None, long), (2, "v", None), (4, "w", "short"), (5, "x", "short")], "page_id long, url string, html string")
    write_archives(pages, workdir + "/warc")
    got = {r["record_id"][10:-1]: (r["record_type"], r["payload"], r["refers_to"]) for r in read_archives(spark, workdir + "/warc").collect()}
    assert got["1"] == ("response", long.encode(), None) and got["3"] == ("revisit", None, "<urn:page:1>")
    assert [bytes(got[k][1]) for k in "245"] == [b"", b"short", b"short"]


def test_salvage_finds_records_after_damage():
    # Deliberately corrupted bytes, made up for the test.
    good = [record(b"a" * 300), record(b"bb WARC/1.0\r\n bb"), record(b"c")]
    plain = good[0] + good[1][:-9] + b"???" + good[2]
    found = list(salvage(plain))
    assert [f.payload for f in found] == [b"a" * 300, None, b"c"]
    assert sum(f.length for f in found) == len(plain)
    packed = [gzip.compress(g) for g in good]
    broken = packed[0] + packed[1][:20] + b"\0" + packed[1][21:] + packed[2]
    assert [f.payload for f in salvage(broken)] == [b"a" * 300, None, b"c"]
    assert list(salvage(b"")) == []


def test_many_members_are_read_in_linear_time():
    member = gzip.compress(record(b"x" * 50))
    found = list(salvage(member * 30_000))
    assert len(found) == 30_000 and {f.payload for f in found} == {b"x" * 50}


def test_archive_files_are_bounded_by_bytes(spark, workdir, monkeypatch):
    monkeypatch.setattr(archives, "FILE_BYTES", 20_000)
    pages = spark.range(50).select(F.col("id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.repeat(F.col("id").cast("string"), 2000).alias("html"))
    write_archives(pages.coalesce(1), workdir + "/warc")
    sizes = [r["length"] for r in spark.read.format("binaryFile").load(workdir + "/warc").select("length").collect()]
    assert len(sizes) > 5 and max(sizes) < 40_000
    assert read_archives(spark, workdir + "/warc").where("record_type = 'response'").count() == 50


def test_page_without_furniture():
    html = """<html><head><title>t</title></head><body><header>H</header><nav><a>m</a></nav><div class="cookie-notice">c</div>
    <article><h1>Title &amp; more</h1><p><b>One<br>two<p>three <i>four</i></p><div class="comments"><p>me too</p></div></article>
    <script>var t = "</p>";</script><footer>f</footer></body></html>"""
    assert Page(html).main_text(set()) == "Title & more\nOne two\nthree four"
    assert Page("").main_text(set()) == "" and Page("<div>" * 5000 + "deep").main_text(set()) == "deep"


def test_names_that_only_mention_furniture_keep_the_article():
    post = '<article class="post category-social"><div class="article-header"><h1>Title</h1></div><div class="header"><h2>Part</h2></div><p>Text</p></article>'
    aside = '<div class="sidebar-left">s</div><div id="cookieBanner">c</div>'
    for name in ("content has-sidebar", "no-sidebar", "widget"):
        assert Page(f'<body>{aside}<div class="{name}">{post}</div></body>').main_text(set()) == "Title\nPart\nText"
    comments = '<div class="comments-area"><article class="comment">me too</article></div>'
    assert Page(f"<body>{post}{comments}</body>").main_text(set()) == "Title\nPart\nText"
    assert Page(f'<div class="content no-sidebar">Plain</div>{aside}').main_text(set()) == "Plain"


def test_odd_markup_and_marked_blocks_leave_no_text():
    # Made-up pages with broken markup, and an article that holds blocks named as furniture.
    assert Page("<article><p>One</p><![x[ y ]]><![CDATA[ z ]]><p>Two</p><!-- open <p>Three</p></article>").main_text(set()) == "One\nTwo"
    names = "reader-comments user-comments ad-728x90 google-ad adsbygoogle cookie-consent-v2 related-articles".split()
    blocks = "".join(f'<div class="{name}">x</div>' for name in names)
    assert Page(f"<article><p>One</p>{blocks}</article>").main_text(set()) == "One"


def test_sentences_that_articles_share_stay(spark):
    rows = [(f"http://a.example/{i}", f"<article><div>Heat the oven to 180 degrees.</div><div>Share this</div><p>dish {i}</p></article>") for i in range(8)]
    got = extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r["text"] for r in got) == [f"Heat the oven to 180 degrees.\ndish {i}" for i in range(8)]


def test_site_template_goes(spark):
    rows = [(i, f"http://a.example/{i}", f"<div><div>Our site says hello</div><div>story {i} text</div></div>") for i in range(8)]
    rows += [(9, None, None), (10, "http://b.example/", "<div>Our site says hello</div>")]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"story {i} text" for i in range(8)}, 9: "", 10: "Our site says hello"}


def test_template_of_a_small_part_of_a_large_host_goes(spark):
    rows = [(f"http://a.example/{i}", f"<div>{'<div>Part notice</div>' * (i < 110)}<div>story {i}</div></div>") for i in range(1500)]
    got = extract_main_text(spark.createDataFrame(rows, "url string, html string"))
    assert got.where("text like '%notice%'").count() == 0 and got.where("text like 'story %'").count() == 1500


def vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    rows = np.vstack([base, base[:10] + rng.normal(size=(10, 16)) * 0.05, base[:5]])
    data = [(i, v.tolist(), int(i % 10 > 6)) for i, v in enumerate(rows)]
    data += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, rows[0].tolist(), None), (104, [1.0, None], 1)]
    return spark.createDataFrame(data, "vec_id long, embedding array<double>, label int"), data


def test_near_duplicates_match_all_pairs(spark):
    table, data = vectors(spark)
    usable = [(i, np.array(v), c) for i, v, c in data if i < 100]
    links = {i: {j for j, w, d in usable if j != i and c == d and v @ w >= 0.93 * np.linalg.norm(v) * np.linalg.norm(w)} for i, v, c in usable}
    root = {i: i for i, _, _ in data}
    for _ in data:
        for i, near in links.items():
            root[i] = min([root[i], *(root[j] for j in near)])
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicates(table).collect()}
    assert got == {i: (len(links.get(i, ())), root[i], root[i] == i) for i, _, _ in data}


def test_links_hold_across_many_clusters(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CLUSTER_ROWS", 50)
    rng = np.random.default_rng(4)
    middle = rng.normal(size=64)
    pairs = rng.normal(size=(400, 64))
    rows = np.vstack([middle + rng.normal(size=(1500, 64)) * 0.24, pairs, pairs + rng.normal(size=(400, 64)) * 0.36])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    got = np.array([r["n_links"] for r in near_duplicates(table).orderBy("vec_id").collect()])
    assert (got <= links).all()
    assert got[:1500].sum() >= 0.97 * links[:1500].sum() and got[1500:].sum() >= 0.97 * links[1500:].sum()


def test_top_inner_products_match_sorting(spark):
    table, data = vectors(spark)
    whole = table.where("vec_id != 104").select("vec_id", F.transform("embedding", lambda x: F.when(F.isnan(x), x).otherwise(F.floor(x * 8).cast("double"))).alias("vector"))
    usable = [(i, np.floor(np.array(v) * 8)) for i, v, _ in data if v and i not in (102, 104)]
    got = {}
    for r in top_inner_products(whole, whole.where("vec_id % 9 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    for i, v in usable:
        if i % 9 == 0:
            assert got[i] == [(int(-s), j) for s, j in sorted((-(v @ w), j) for j, w in usable if j != i)[:5]]
