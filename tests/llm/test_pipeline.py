"""The corpus pipeline on a small made-up corpus with odd rows; the private key and the password are invented."""

from __future__ import annotations

import random
import tempfile

import numpy as np

import corpus_pipeline
from mergewise.llm.tokens import encoder_of, tokenizer_file
from tests.llm.samples import words

KEY = "-----BEGIN PRIVATE KEY-----\nMIIEabc123\nxyz==\n-----END PRIVATE KEY-----"
ITEM = words(900, 30)


def prose(seed: int) -> str:
    """Sentences of invented words."""
    r = random.Random(seed)
    return " ".join(words(1000 * seed + k, r.randint(5, 12)).capitalize() + "." for k in range(8))


def junk(seed: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(["|", "##", "$$$", "12", "|", "%", "|"]) for _ in range(60))


def test_each_row_is_judged_by_its_own_text(spark):
    texts = [(k, prose(k)) for k in range(60)] + [(k, junk(k)) for k in range(60, 100)]
    odd = [
        (3, f"{prose(201)} {ITEM} {prose(202)}"),  # leaks, and shares its id with a clean row
        (None, f"{prose(203)} {ITEM}"),  # leaks without an id
        (None, prose(204)),
        (None, prose(205)),
        (7, prose(7)),  # the same row again
        (110, prose(9)),  # a copy under another id
        (111, f"{prose(206)} {KEY} {prose(207)}"),
        (112, f"{prose(208)} password = hunter22hunter22 {prose(209)}"),
    ]
    rows = [(i, t, "en", None, len(t), "a", 1, "b") for i, t in texts + odd]
    columns = "doc_id long, text string, lang string, source string, n_chars long, _spans string, _blob int, row string"
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, columns).repartition(4).write.parquet(f"{root}/documents.parquet")
    labels = [(k, int(k < 60), 0) for k in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")

    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, root).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
        assert docs.columns == [c.split()[0] for c in columns.split(", ")]
    kept = docs.collect()
    want = [(k, prose(k)) for k in range(60)] + [(None, prose(204)), (None, prose(205))]
    want += [(111, f"{prose(206)} [secret] {prose(207)}"), (112, f"{prose(208)} [secret] {prose(209)}")]
    assert sorted((r["doc_id"] or -1, r["text"]) for r in kept) == sorted((i or -1, t) for i, t in want)
    assert all(r["n_chars"] == len(r["text"]) and (r["_spans"], r["_blob"], r["row"]) == ("a", 1, "b") for r in kept)

    encoder = encoder_of(tokenizer_file("byte_bpe_50k.json"))
    expected = sorted(np.frombuffer(encoder.encode(t), "<u4").tolist() + [1] for _, t in want)
    found = []
    for sequence in corpus_pipeline.run(spark, root).collect():
        ids = np.frombuffer(sequence["ids"], "<u2").tolist()
        assert len(ids) == sequence["n_tokens"] <= 2048
        ends = [k + 1 for k, i in enumerate(ids) if i == 1]
        found += [ids[a:b] for a, b in zip([0, *ends], ends)]
    assert sorted(found) == expected
