"""Laws of the ingest jobs that SQL cannot state directly."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from mergewise.plans import jobs
from mergewise.sources.tables import Tables
from tests.conftest import sf_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exploded_items_equal_parsed_elements(spark, folder):
    """Each item re-serialises its array element: same values as Python parses."""
    root = sf_dir(folder)
    got = {(r.response_id, r.pos): json.loads(r.item) for r in jobs.explode_response_pages(spark, root).collect()}
    raw = Tables(spark, root).api_responses.collect()
    want = {}
    for r in raw:
        if r.endpoint not in ("pulls", "files", "reviews", "contributors") or r.status != 200:
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(doc, list):
            for i, item in enumerate(doc):
                want[(r.response_id, i)] = item
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_round_trip_keeps_every_value(spark, folder):
    root = sf_dir(folder)
    back = jobs.csv_round_trip(spark, root)
    src = Tables(spark, root).pr_list
    assert back.columns == src.columns
    assert _rows(back) == _rows(src)


def test_csv_round_trip_odd_text(spark):
    from mergewise.sources.csv import read_csv, write_csv

    # Invented text with the characters that break naive CSV handling.
    rows = [("a\r\nb", " lead", "trail ", '"q"', "", None, "x\ry", "emoji \U0001F468‍\U0001F469", "a,b", "\n")]
    schema = ", ".join(f"c{i} string" for i in range(10))
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t.csv"
    assert write_csv(df, path)
    assert [tuple(r) for r in read_csv(spark, path, schema).collect()] == rows
    empty_path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/e.csv"
    assert not write_csv(df.limit(0), empty_path)
    assert not os.path.exists(empty_path)


def test_crawler_csv_keeps_crlf_text_and_reads_na_tokens(spark):
    from mergewise.sources.csv import read_crawl_csv

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Invented crawler output: CR LF records with a CR LF inside a quoted body.
    with open(f"{base}/crlf.csv", "wb") as f:
        f.write(b'number,body,title\r\n1,"x\r\ny",NA\r\n2,,"t, u"\r\n')
    with open(f"{base}/lf.csv", "wb") as f:
        f.write(b'number,body,title\n1,"x\r\ny",NA\n2,,"t, u"\n')
    for name in ("crlf.csv", "lf.csv"):
        rows = [tuple(r) for r in read_crawl_csv(spark, f"{base}/{name}", PR_NUMBER_SCHEMA).orderBy("number").collect()]
        assert rows == [(1, "x\r\ny", None), (2, None, "t, u")]


PR_NUMBER_SCHEMA = "number bigint, body string, title string"
