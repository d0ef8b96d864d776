"""Rules, scores, secrets, packing, mixing and repeated passages on small rows made up for the tests."""

import hashlib
import random
import re
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import mixing, packing, quality_model, quality_rules, repeated_text, secret_scan
from starmart.llm.measures import COUNTS, count_text

SCHEMA = "doc_id long, text string, failed string, words int"


def table(spark, texts, schema=SCHEMA):
    """Documents with two further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], schema)


ODD = [None, "", " \n\t ", "a", "\u00a0", "word " * 3000, "Ünï cödé ß", "same", "same"]


def test_counts_agree_with_a_plain_count():
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choice(["a", "b", "C", " ", "\n", "#", "é", "|", " a b c"]) for _ in range(rng.randint(0, 80)))
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        got = dict(zip(COUNTS, count_text(text), strict=True))
        assert got["n_words"] == len(words) and got["word_chars"] == sum(map(len, words))
        assert got["n_repeat_words"] == len(covered) and got["n_dup_lines"] == len(lines) - len(set(lines))
        assert got["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))


def test_ledger_policies_and_ablations(spark):
    good = " ".join(f"w{i}" for i in range(60))
    docs = table(spark, [good, "few words", "a b c " * 40, "# " + "& ".join(f"w{i}" for i in range(60)), None])
    ledger = quality_rules.rule_ledger(docs).cache()
    kept = ledger.select("doc_id", quality_rules.passes(quality_rules.CURRENT).alias("k")).collect()
    assert {r["doc_id"] for r in kept if r["k"]} == {0}
    found = {r["rule"]: r for r in quality_rules.ablations(ledger, quality_rules.CURRENT).collect()}
    assert found["few_words"]["n_failed"] == 2 and found["symbols"]["n_only_this"] == 1
    rows = [r["failed"] for r in ledger.collect()]
    for rule in quality_rules.RULES:
        alone = sum(f == 1 << rule.bit for f in rows)
        assert (found[rule.name]["n_only_this"] if rule.name in found else 0) == alone


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert quality_model.fit(np.empty((0, 3)), np.empty(0)).score(x).tolist() == [0.5] * 4000


def test_quality_scores_of_held_out_documents(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choice("the of and river stone light water".split()) + str(rng.randint(0, 99)) for _ in range(80)) for _ in range(150)]
    bad = ["SPAM!! " * rng.randint(20, 90) for _ in range(150)]
    docs = table(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 150), 0) for i in range(300)] + [(900, None, None)], "doc_id long, quality int, toxic int")
    score = quality_model.scorer(quality_model.train(docs, labels))
    rows = docs.select("doc_id", quality_model.held_out().alias("h"), score("text").alias("s")).collect()
    assert len(rows) == 309 and all(0 <= r["s"] <= 1 for r in rows)
    assert all(r["h"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    assert all((r["s"] >= 0.3) == (r["doc_id"] < 150) for r in rows if r["h"] and r["doc_id"] < 300)
    assert quality_model.keep_good(docs.limit(0), labels).count() == 0


# Credentials below are made up for the tests.
KEY = "qX7vB2mK9pL4wR8tZ1nC6yH3"


def test_secrets_by_pattern_and_entropy(spark):
    texts = [
        f'é password = "{"z1" * 8}" end', "AKIA" + "ABCDEFGH12345678", "x " + "0123456789abcdef" * 2, f"key {KEY} here",
        "https/docs/2024/some-long-path-of-words/index thisisaverylongwordwithoutanyspaces 2024-11-05/2024-11-06", None, "", "token: short",
    ]
    rows = [[tuple(s) for s in r["secrets"]] for r in secret_scan.scan_texts(table(spark, texts)).orderBy("doc_id").collect()]
    assert rows[0] == [("assign", 2, 30)] and rows[1] == [("access", 0, 20)] and rows[2] == [("hex", 2, 34)]
    assert [k for k, _, _ in rows[3]] == ["entropy"] and rows[4:] == [[], [], [], []]
    clean = [r["text"] for r in secret_scan.remove_secrets(table(spark, texts)).orderBy("doc_id").collect()]
    assert clean[0] == 'é [secret]" end' and clean[3] == "key [secret] here" and clean[4:] == texts[4:]


def test_random_keys_without_digits_and_short_ones_are_found():
    rng = random.Random(8)
    letters = string.ascii_letters
    for chars, length in ((letters, 20), (letters, 24), (letters + string.digits, 16), (letters + string.digits, 19), (string.ascii_lowercase, 24)):
        keys = ["".join(rng.choices(chars, k=length)) for _ in range(500)]
        assert sum(bool(secret_scan.find_secrets(f"key {k} here")) for k in keys) >= 0.85 * len(keys)
    words = """getElementsByClassName AbstractSingletonProxyFactoryBean MAX_RETRIES_PER_CONNECTION Donaudampfschifffahrtsgesellschaft
        /usr/lib/python3/site internationalization anticonstitutionnellement screenshot20240105 some-long/path_2024"""
    assert secret_scan.find_secrets(words) == []


def test_window_entropy_equals_the_direct_formula():
    run = KEY + KEY[::-1] + "aaaa"
    direct = [-sum(c / 20 * np.log2(c / 20) for c in np.unique(list(run[i : i + 20]), return_counts=True)[1]) for i in range(len(run) - 19)]
    assert np.allclose(secret_scan.window_entropies(run), direct)


def test_packing_is_gapless_and_keeps_every_token(spark):
    path = packing.default_tokenizer()
    texts = [*ODD, "It's FINE... (really) don't!! 12,5%", "<|endoftext|> A.B, x", "word### x&&& $$$"] + ["river stone"] * 50
    rows = packing.pack_documents(table(spark, texts), path, 64).toPandas().sort_values(["doc_id", "piece"])
    plain = packing.Tokenizer.from_file(path)
    for doc, own in rows.groupby("doc_id"):
        ids = plain.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids
        assert own["start"].tolist() == list(range(0, len(ids), 64))
        assert own["ids_crc32"].tolist() == [zlib.crc32(b) for b in own["ids"]]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 64
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 64) + 1
    assert packing.pack_documents(table(spark, []), path).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_repeated_passages_equal_brute_force(spark, block_bytes):
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(12)]
    texts = []
    for _ in range(60):
        words = [rng.choice("abcde") + str(rng.randint(0, 9)) for _ in range(rng.randint(0, 30))]
        at, cut = rng.randint(0, len(words)), rng.randint(3, 12)
        texts.append(" ".join(words[:at] + passage[:cut] + words[at:]))
    texts += [*ODD, texts[5], texts[5]]
    seen, expected = set(), {}
    for doc, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 5):
            window = tuple(words[i : i + 6])
            gone |= set(range(i, i + 6)) if window in seen else set()
            seen.add(window)
        expected[doc] = (b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone))
    got = repeated_text.remove_repeats(table(spark, texts), 6, block_bytes).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in got} == expected and len(got) == len(texts)


def test_repeated_passages_of_an_empty_table(spark):
    assert repeated_text.remove_repeats(table(spark, [])).count() == 0


def test_mix_meets_its_targets(spark):
    # Made-up words in place of insults.
    texts = ["plain river stone " * 5 + str(i) for i in range(200)] + ["plain glorp stone zarf " * 4 + str(i) for i in range(100)] + ODD
    labels = spark.createDataFrame([(i, 1, int(i >= 200)) for i in range(300)], "doc_id long, quality int, toxic int")
    domains = {"clean": "toxic = 0", "toxic": "toxic = 1"}
    rows = mixing.mix(table(spark, texts), labels, {"clean": 0.8, "toxic": 0.2}, domains).toPandas().set_index("doc_id")
    assert len(rows) == len(texts) and rows["rate"].between(0, 1).all()
    tokens = rows["rate"] * rows["n_tokens"]
    shares = [(tokens * rows[d]).sum() / tokens.sum() for d in domains]
    assert abs(shares[1] - 0.2) < 0.02 and rows["rate"][:200].min() > 0.95
    # A domain with hardly any documents does not hold the others down.
    scarce = mixing.mix(table(spark, texts[:201]), labels, {"clean": 0.8, "toxic": 0.2}, domains).toPandas()
    assert scarce["kept"].sum() >= 195
    none = labels.limit(0)
    assert mixing.mix(table(spark, texts), none, {"clean": 0.5, "toxic": 0.5}, domains).count() == len(texts)
    assert mixing.keep_mix(table(spark, []), labels).columns == ["doc_id", "text", "failed", "words"]


@pytest.mark.parametrize("order", [("clean", "toxic"), ("toxic", "clean")])
def test_mix_repeats_a_scarce_domain(spark, order):
    # Made-up words in place of insults.
    texts = ["plain river stone " * 5 + str(i) for i in range(300)] + ["plain glorp stone zarf " * 4 + str(i) for i in range(30)]
    labels = spark.createDataFrame([(i, 1, int(i >= 300)) for i in range(330)], "doc_id long, quality int, toxic int")
    domains = {d: f"toxic = {int(d == 'toxic')}" for d in order}
    rows = mixing.mix(table(spark, texts), labels, dict.fromkeys(order, 0.5), domains).toPandas().set_index("doc_id")
    tokens = rows["copies"] * rows["n_tokens"]
    assert abs(tokens[300:].sum() / tokens.sum() - 0.5) < 0.03 and rows["kept"].all()
    assert abs(rows["reached_toxic"][0] - 0.5) < 0.01 and rows["target_toxic"][0] == 0.5
    kept = mixing.keep_mix(table(spark, texts), labels, {"clean": 0.5, "low": 0.0, "toxic": 0.5}).groupBy("doc_id").count().collect()
    assert len(kept) >= 295 and min(r["count"] for r in kept if r["doc_id"] >= 300) > 5


def test_a_domain_without_documents_repeats_nothing(spark):
    texts = ["plain river stone " * 5 + str(i) for i in range(300)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(300)], "doc_id long, quality int, toxic int")
    kept = mixing.keep_mix(table(spark, texts), labels, {"clean": 0.9, "low": 0.1, "toxic": 0.0})
    assert 290 <= kept.count() <= 310


def test_packing_remembers_words_in_use(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 50)
    texts = [f"the river and w{i} stone. w{i + 1}, light" for i in range(200)]
    some = packing.WordTokenizer(packing.default_tokenizer())
    plain = [np.array(some.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert [ids for t in texts for ids in some.encode([t])] == plain


def test_digest_of_spans(spark):
    spans = F.array(F.struct(F.lit("hex").alias("kind"), F.lit(2).alias("start"), F.lit(20).alias("end")))
    row = spark.range(1).select(F.sha2(secret_scan._listing(spans), 256).alias("d")).first()
    assert row["d"] == hashlib.sha256(b"hex:2:20").hexdigest()
