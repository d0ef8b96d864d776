"""Near copies, vector search, URL filtering and page text on small rows made up for the tests."""

import random

import numpy as np
import pytest
import xxhash

from starmart.llm import near_copies, page_text, url_filter, vector_search


def fingerprint(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest member of each node's group, by plain search."""
    root = {}
    for n in sorted(nodes):
        todo = [n] if n not in root else []
        while todo:
            a = todo.pop()
            if a not in root:
                root[a] = n
                todo += [b for b in nodes if b not in root and linked(a, b)]
    return root


@pytest.mark.parametrize("part_rows", [2000, 3])
def test_near_copy_groups_equal_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(near_copies, "PART_ROWS", part_rows)
    rng = random.Random(4)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(300)) for _ in range(8)]
    texts = [None, "", "One", "one", "a b"]
    for text in base:
        words = text.split()
        for _ in range(6):
            words[rng.randrange(300)] = "changed"
            texts += [" ".join(words)]
    prints = {i + 5: fingerprint(t) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i + 5, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    rows = near_copies.near_copy_groups(docs).collect()
    assert {r["doc_id"]: r["fp"] % (1 << 64) for r in rows} == prints
    expected = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    kept = near_copies.keep_first_copies(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(expected.values())
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_smallest_reachable_follows_long_chains(spark):
    order = random.Random(5).sample(range(100), 100)
    edges = spark.createDataFrame(list(zip(order, order[1:], strict=False)) + [(200, 201), (7, 7)], "a long, b long")
    assert {r["node"]: r["root"] for r in near_copies.smallest_reachable(edges).collect()} == {n: 0 for n in range(1, 100)} | {201: 200}


def test_nearest_vectors_find_copies_ties_and_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 400)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1000, 16)) * rng.random((1000, 1))
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0, 2.0]), (2100, [float("inf")] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    found = vector_search.nearest_vectors(df, df.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        scores = (vectors * vectors[query]).sum(1)
        best = [i for i in np.lexsort((np.arange(1000), -scores)) if i != query][:20]
        hits += len(set(best) & set(own["vec_id"]))
        assert own["rank"].tolist() == list(range(1, 21)) and np.allclose(own["score"], scores[own["vec_id"]], rtol=1e-12)
        assert list(zip(-own["score"], own["vec_id"], strict=True)) == sorted(zip(-own["score"], own["vec_id"], strict=True))
    assert found["query_id"].nunique() == 50 and hits >= 0.95 * 1000
    assert vector_search.nearest_vectors(df.limit(0), df).count() == 0


@pytest.mark.parametrize("size", [1e-170, 1e-20, 1e150])
def test_vectors_of_any_length_are_found(spark, size):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(60, 4)) * size
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, vectors[3].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = vector_search.nearest_vectors(df, df.where("vec_id = 0"), k=5).toPandas().sort_values("rank")
    scores = (vectors / size) @ (vectors[0] / size)
    best = [i for i in np.argsort(-scores) if i != 0][:5]
    assert set(found["vec_id"]) == set(best) if size > 1e-100 else set(found["vec_id"]) <= set(range(1, 60))


def test_one_row_stays_of_each_group_of_copies(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "b"), (3, "something else " * 9, "c"), (3, "something else " * 9, "c"),
            (None, text, "d"), (None, text, "d"), (4, None, "e"), (5, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = near_copies.keep_first_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["row"]) for r in kept.collect()) == [(0, "d"), (0, "d"), (1, "a"), (3, "c"), (4, "e")]


def test_cascade_is_exact_for_every_host(spark):
    hosts = [f"{a}.h{i}.org" for i in range(400) for a in ("www", "m")] + ["H1.ORG", ""]
    pages = spark.createDataFrame([(i, f"http://{h}/a?b", "x") for i, h in enumerate(hosts)], "page_id long, url string, host string")
    domains = spark.createDataFrame([(f"h{i}.org",) for i in range(0, 400, 7)] + [("unseen.net",), (None,)], "domain string")
    blocked = {f"h{i}.org" for i in range(0, 400, 7)}
    rows = url_filter.filter_pages(pages, domains, {}).collect()
    assert all((r["verdict"] == "block") == (".".join(r["host"].split(".")[-2:]) in blocked) for r in rows) and len(rows) == len(hosts)
    assert {r["verdict"] for r in url_filter.filter_pages(pages, domains.limit(0), {}).collect()} == {"allow"}


def test_url_parts_and_rules(spark):
    cases = {
        "HTTP://WWW.Example.NET/en/x?q#f": ("www.example.net", "/en/x", "example.net/en/", "allow"), "a://b.net": ("b.net", "", None, "allow"),
        "a://b.net/x": ("b.net", "/x", "net/", "block"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "a://x.org/fr/://y": ("x.org", "/fr/://y", "org/fr/", "allow"), "a://planet/x": ("planet", "/x", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    rows = url_filter.filter_pages(pages, spark.createDataFrame([], "domain string")).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == list(cases.values())


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(7)
    for _ in range(500):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        shared, rest = sorted(page_text.shared_lines(a, b)), iter(b)
        assert len(shared) == table[-1][-1] and all(a[i] in rest for i in shared)


def test_article_text(spark):
    article = """<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class="ad big">Buy</div><script>"</p>"</script>
        <article><h1>Head &amp; <b>tail</b></h1><p>One<br>two<p>three <!-- no --></p><div class="comments"><div>Hi</div> there</div>
        <aside>side</aside><form><input>Name</form><p>end</article><footer>&copy; us"""
    plain = "<body><div>Our site</div><p>{}</p><div>All rights</div></body>"
    rows = [
        (1, "http://a.org/1", article), (2, "http://b.org/1", plain.format("first")), (3, "http://b.org/2", plain.format("second")),
        (4, "http://b.org/3", plain.format("third")), (5, None, None), (6, "x", ""), (7, "http://c.org/", "<p>only &lt;b> 1 < 2"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_pages(pages.coalesce(1)).collect()}
    assert got[1] == "Head & tail One two three end" and got[5] == got[6] == "" and got[7] == "only <b> 1 < 2"
    assert {got[2], got[3], got[4]} == {"first", "second", "third"}
    assert page_text.extract_pages(pages.limit(0)).count() == 0


def test_names_of_layout_and_headings_do_not_drop_an_article():
    def text(html):
        return " ".join(line for line, _ in page_text.page_lines(html))

    article = '<article><h2 class="section-header">Head</h2><p>Body</article>'
    for names in ("content with-sidebar", "elementor-widget", "sidebar"):
        assert text(f'<div class="{names}">{article}</div><div class="ad">Buy</div>') == "Head Body"
    assert text('<div class="elementor-widget"><p>Body</div><div class="cookie-banner">Yes</div>') == "Body"
    assert text('<article>Body<div class="comments"><article>Hi</article></div></article><div class="site-menu">Go</div>') == "Body"
    # A name that is not clear leaves the decision to the comparison.
    assert page_text.page_lines(article) == [("Head", False), ("Body", True)]


@pytest.mark.parametrize("html", [
    '<p class="ad">Buy<p>Text', '<ul><li class="share">Share</ul>Text', '<ul><li class="share">Share<li>Text</ul>', '<div><p class="ad">Buy</div>Text',
    '<dl><dt class="ad">Buy<dd>Text</dl>', '<table><tr><td class="ad">Buy<td>Text</table>', '<table><tr class="ad"><td>Buy<tr><td>Text</table>',
    '<p class="ad">Buy<article>Text</article>', '<table><tr><td class="ad"><p>Buy</table>Text',
])
def test_furniture_ends_where_its_end_tag_is_left_out(html):
    assert [line for line, _ in page_text.page_lines(html)] == ["Text"]
