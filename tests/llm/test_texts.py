"""Quality scores, languages, decontamination and near-duplicate texts."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
import xxhash

from mergewise.llm import language, quality, simhash, tiling
from mergewise.llm.components import connected_components
from tests.llm.samples import SCHEMA, documents, odd_texts, words


def groups_of(pairs, nodes):
    """Smallest reachable node of each node, by search."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_and_stars(spark):
    pairs = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 900)] + [(900, 5), (3, 3), (None, 4)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    real = [p for p in pairs if None not in p and p[0] != p[1]]
    assert {r["id"]: r["component_id"] for r in found} == {
        k: v for k, v in groups_of(real, {n for p in real for n in p}).items() if k != v
    }


def plain_fingerprint(text: str) -> int:
    parts = text.encode().lower().split()
    shingles = [b" ".join(parts[k : k + 3]) for k in range(max(len(parts) - 2, 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    base = [words(k, 400) for k in range(6)]
    near = [b.replace(b.split()[30 + j], "changed", 1) for b in base for j in range(8)]
    docs = documents(spark, odd_texts() + base + near + [base[0]] * 30)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    bits = {r["doc_id"]: plain_fingerprint(r["text"] or "") for r in docs.collect()}
    assert {k: r["bits"] % (1 << 64) for k, r in found.items()} == bits
    pairs = [(a, b) for a in bits for b in bits if a < b and (bits[a] ^ bits[b]).bit_count() <= 3]
    assert {k: r["component_id"] for k, r in found.items()} == groups_of(pairs, bits)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(groups_of(pairs, bits).values())


def test_one_row_stays_of_repeated_and_missing_ids(spark):
    a, b, c, d = (words(k, 100) for k in range(4))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, c), (None, d), (None, b), (None, words(9, 100)), (None, words(9, 100))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in simhash.drop_near_duplicates(docs).collect())
    assert kept == sorted([(1, a), (3, b), (3, c), (0, d), (0, words(9, 100))])


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_every_close_fingerprint_shares_a_variant(spark, distance):
    r = np.random.default_rng(distance)
    rows = []
    for k in range(200):
        a = int(r.integers(0, 1 << 63)) * 2 + k % 2
        b = a
        for bit in r.choice(64, distance, replace=False):
            b ^= 1 << int(bit)
        rows.append((*(x - (1 << 64) if x >> 63 else x for x in (a, b)),))
    df = spark.createDataFrame(rows, "a long, b long").select(simhash.variants("a", distance).alias("a"), simhash.variants("b", distance).alias("b"))
    assert df.where("arrays_overlap(a, b)").count() == 200


def test_simhash_of_hot_keys_in_blocks(spark):
    """Fingerprints that share half their bits are compared in blocks with the same result."""
    r = np.random.default_rng(5)
    low = np.unique(r.integers(0, 1 << 12, 900))
    rows = [(int(v),) for v in low]
    members = spark.createDataFrame([(1, *v) for v in rows], "key long, bits long")
    from mergewise.llm.arrow import map_batches
    from mergewise.llm.blocks import meet_in_blocks
    from functools import partial

    def linked(block):
        met = meet_in_blocks(members, "key", "bits", block)
        return connected_components(map_batches(met, partial(simhash._close_pairs, distance=1), "a long, b long"), "a", "b")

    want = groups_of([(int(a), int(b)) for a in low for b in low if a < b and int(a ^ b).bit_count() <= 1], map(int, low))
    for block in (10_000, 100):
        got = {r["id"]: r["component_id"] for r in linked(block).collect()}
        assert {k: got.get(k, k) for k in want} == want


def test_quality_on_held_out_documents(spark):
    good = [f"{words(k, 60).capitalize()}. {words(k + 500, 40).capitalize()}." for k in range(150)]
    poor = [" ".join(f"{w}### {w}###" for w in words(k, 50).split()) for k in range(150)]
    docs = documents(spark, odd_texts() + [t for pair in zip(good, poor) for t in pair])
    first = len(odd_texts())
    marks = spark.createDataFrame([(k, (k - first + 1) % 2) for k in range(first, first + 200)] + [(1, None), (None, 1)], "doc_id long, quality int")
    scored = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, marks).collect()}
    assert len(scored) == docs.count() and all(0 <= s <= 1 for s in scored.values())
    right = [(scored[k] >= 0.3) == ((k - first + 1) % 2) for k in range(first + 200, first + 300)]
    assert np.mean(right) > 0.97
    kept = quality.drop_low_quality(docs, marks)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k, s in scored.items() if s >= 0.3}


def test_quality_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents(spark, odd_texts())
    assert {r["score"] for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), none).count() == 0


def test_languages_by_family_and_pair(spark):
    alphabets = {"en": "thewandor", "de": "scheungzw", "fr": "éqouxèlai", "es": "ñóarciosd", "zz": "жшщюябвгд"}
    rows = [(k, words(k, 30, list(alphabets.values())[k % 5]), list(alphabets)[k % 5], None, 1) for k in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.fit(docs.where("doc_id < 300").unionByName(spark.createDataFrame([(999, None, None, None, 0), (998, "12", "en", None, 2)], SCHEMA)))
    assert sorted(map(tuple, model.families)) == [("de", "en"), ("es", "fr"), ("zz",)]
    found = {r["doc_id"]: r for r in language.predict_languages(docs.where("doc_id >= 300"), model).collect()}
    assert np.mean([found[k]["lang_pred"] == rows[k][2] for k in found]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found.values())
    odd = {r["doc_id"]: r["lang_pred"] for r in language.predict_languages(documents(spark, odd_texts() + ["12 ..."]), model).collect()}
    assert [odd[k] for k in (0, 1, 2, 8)] == ["und"] * 4


def test_languages_without_training_rows(spark):
    docs = documents(spark, odd_texts())
    model = language.fit(docs.limit(0))
    assert {(r["lang_pred"], r["score"]) for r in language.predict_languages(docs, model).collect()} == {("und", 0.0)}


def test_leaks_whole_reordered_and_partial(spark):
    items = {k: words(k + 100, 40) for k in range(5)}
    cut = items[1].split()
    around = words(9, 300)
    texts = [
        *odd_texts(),
        f"{around} {items[0].upper()} {around}",
        f"{around} {' '.join(cut[20:])}! {around} {' '.join(cut[:20])}",
        f"{around} {' '.join(items[2].split()[:20])} {around}",
        around,
        f"{items[3]} {items[4]} " * 50,
    ]
    known = spark.createDataFrame([*items.items(), (8, None), (9, "a b"), (10, "!")], "item_id long, text string")
    docs = documents(spark, texts)
    at = len(odd_texts())
    found = {(r["doc_id"], r["item_id"]): r for r in tiling.find_leaks(docs, known).collect()}
    assert set(found) == {(at, 0), (at + 1, 1), (at + 4, 3), (at + 4, 4)}
    assert (found[at + 1, 1]["tiles"], found[at, 0]["coverage"]) == (2, 1.0)
    clean = tiling.drop_leaking(docs, known)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {at, at + 1, at + 4}
    assert tiling.find_leaks(docs, known.limit(0)).count() == 0


def greedy(doc, item, match):
    """Greedy string tiling by trying every pair of positions."""
    used_d, used_i, total = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n] and i + n not in used_i and d + n not in used_d:
                    n += 1
                best = max(best, (n, -i, -d))
        n, i, d = best[0], -best[1], -best[2]
        if n < match:
            return total
        used_i |= set(range(i, i + n))
        used_d |= set(range(d, d + n))
        total += n


def test_tiling_equals_brute_force():
    r = np.random.default_rng(3)
    for k in range(80):
        kinds = (12, 4, 2)[k % 3]
        item = [f"w{x}" for x in r.integers(0, kinds, 25)]
        doc = [f"w{x}" for x in r.integers(0, kinds, 20)] + item[10:] + ["gap"] + item[:12] + [f"w{x}" for x in r.integers(0, kinds, 60)]
        found = list(tiling.ItemIndex([(k, " ".join(item))], 5, 3).find(" ".join(doc), 0.0))
        assert found[0][1] == pytest.approx(greedy(doc, item, 3) / len(item))


def test_short_items_and_scripts_without_spaces(spark):
    items = {1: "Yes", 2: "forty two", 3: "by no means all", 4: "床前明月光疑是地上霜", 5: "no such thing"}
    texts = ["He said: yes!", "Forty-two. By no means. All", "月下。床前明月光,疑是地上霜。舉頭", "疑是地上", "yesterday; no such things", None, ""]
    docs = documents(spark, texts)
    known = spark.createDataFrame([*items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["coverage"]) for r in tiling.find_leaks(docs, known).collect()}
    assert found == {(0, 1, 1.0), (1, 2, 1.0), (1, 3, 1.0), (2, 4, 1.0)}
    assert {r["doc_id"] for r in tiling.drop_leaking(docs, known).collect()} == {0, 1, 3, 4, 5, 6}


def test_a_million_equal_words_stay_within_memory():
    index = tiling.ItemIndex([(1, "a " * 40), (2, "a b " * 20)], 5, 3)
    tracemalloc.start()
    found = list(index.find("a " * 1_000_000 + "b a " * 20, 0.8))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [hit[:3] for hit in found] == [(1, 1.0, 1), (2, 1.0, 1)]
    assert peak < 400 << 20
