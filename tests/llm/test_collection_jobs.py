"""The ready-made jobs on a small collection, compared with plain versions.  All texts, addresses and keys are made up."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from starmart.llm import near_copies, quality_rules, repeated_text, secret_scan, url_filter, vector_search

WORD = re.compile("[^\x20\x09-\x0d]+")


def _documents():
    rng = random.Random(11)
    words = ["stone", "river", "Light", "of", "the", "naïve", "x|y", "#1", " ", "ЖУК"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([5, 49, 50, 120]))) for _ in range(60)]
    texts += [texts[3], texts[3].replace("stone", "Stone", 1), texts[5] + "\n" + texts[5] + "\n\n" + texts[5], None, "", " \t\n"]
    texts += [t + " " + texts[7] for t in texts[10:14]] + ["again and " * 400]
    key, digits = "aB3dE5gH7jK9mN1pQ3sT5v", "0123456789abcdef"
    texts += [f'é API_KEY : "{key}" end', f"token={key[:11]}", f"AKIA{'Q' * 14} AKIA{'Q' * 13}", f"x{digits}z {digits[:15]}", f"secret='{digits}'"]
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def collection(tmp_path_factory):
    folder, rows = tmp_path_factory.mktemp("collection"), _documents()
    order = rows[::2] + rows[1::2]
    pq.write_table(pa.table({"doc_id": [i for i, _ in order], "text": [t for _, t in order], "lang": [None] * len(order)}), folder / "documents.parquet")
    urls = ["http://Cheap-Pills.example.com/a", "http://m.casino.org/b?c", "http://ads/x", "http://loads.example.com/", "http://ads.example.net/en/1",
            "http://x.casino.net/", None, "casino", "http://a.fr/ads-x.com"]
    pq.write_table(pa.table({"page_id": range(len(urls)), "url": urls, "html": [""] * len(urls)}), folder / "pages.parquet")
    vectors = np.random.default_rng(2).normal(size=(200, 8)).tolist()
    vectors[40], vectors[41], vectors[42] = None, [0.0] * 8, vectors[43]
    pq.write_table(pa.table({"vec_id": range(200), "embedding": pa.array(vectors, pa.list_(pa.float32()))}), folder / "embeddings.parquet")
    return str(folder), dict(rows)


def _table(df, columns):
    assert df.columns[: len(columns)] == columns
    rows = df.select(columns).collect()
    return {r[0]: tuple(r[1:]) for r in rows}, len(rows)


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_pages_of_suspect_domains_are_blocked(spark, collection):
    got, n = _table(url_filter.judge_pages(spark, collection[0]), ["page_id", "host", "path", "rule", "verdict"])
    assert n == 9 and [got[i][3] for i in range(9)] == ["block", "block", "allow", "allow", "allow", "block", "allow", "allow", "allow"]
    assert got[4] == ("ads.example.net", "/en/1", "example.net/en/", "allow") and got[5][2] == "net/"


def test_secrets_by_pattern(spark, collection):
    patterns = {
        "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|(?i:secret|token|api_?key))["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 12),
        "access": ("(AKIA[A-Z0-9]+)", 18), "hex": ("([0-9a-f]+)", 16),
    }
    got, n = _table(secret_scan.list_secrets(spark, collection[0]), ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])
    assert n == len(collection[1])
    for doc, text in collection[1].items():
        found = {k: [m.span() for m in re.finditer(p, text or "") if len(m[1]) >= least] for k, (p, least) in patterns.items()}
        spans = sorted((s, i, e, k) for i, k in enumerate(found) for s, e in found[k])
        listing = ",".join(f"{k}:{s}:{e}" for s, _, e, k in spans)
        assert got[doc][:4] == (*map(len, found.values()), _sha(listing))
        assert set(filter(None, listing.split(","))) <= set(got[doc][4].split(","))
    assert sum(r[0] for r in got.values()) == 2


def test_repeated_passages(spark, collection):
    got, n = _table(repeated_text.remove_repeated_passages(spark, collection[0]), ["doc_id", "n_words", "n_removed", "kept_sha256"])
    seen, want = set(), {}
    for doc, text in sorted(collection[1].items()):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        want[doc] = len(words), len(gone), _sha(" ".join(w for i, w in enumerate(words) if i not in gone))
    assert got == want and n == len(want) and sum(r[1] for r in want.values()) > 900


def test_near_copies(spark, collection):
    got, n = _table(near_copies.group_documents(spark, collection[0]), ["doc_id", "fingerprint", "component_id"])
    prints = {}
    for doc, text in collection[1].items():
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {d: d for d in prints}
    for _ in prints:
        root = {a: min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
    assert got == {d: (f"{prints[d]:016x}", root[d]) for d in prints} and n == len(prints) > len(set(root.values()))


def test_quality_measures_and_verdicts(spark, collection):
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    got, n = _table(quality_rules.judge_documents(spark, collection[0]), columns)
    for doc, text in collection[1].items():
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        symbols = len(re.findall("[#*$%&|<>]", text or ""))
        assert got[doc][:6] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and got[doc][6])
    assert n == len(collection[1])


def test_nearest_vectors(spark, collection):
    found = vector_search.search_embeddings(spark, collection[0])
    assert found.columns[:4] == ["query_id", "rank", "vec_id", "score"]
    rows = pq.read_table(f"{collection[0]}/embeddings.parquet").to_pydict()["embedding"]
    vectors = {i: np.array(v, float) for i, v in enumerate(rows) if v and any(v)}
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    hits = 0
    for q in (v for v in vectors if v % 20 == 0):
        best = sorted((-float(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:20]
        own = [got.pop((q, rank)) for rank in range(1, 21)]
        assert own == sorted(own, key=lambda r: (-r[1], r[0])) and all(abs(s - vectors[q] @ vectors[i]) < 1e-12 for i, s in own)
        hits += len({i for i, _ in own} & {i for _, i in best})
    assert not got and hits >= 0.9 * 20 * 9
