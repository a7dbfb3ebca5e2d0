"""Listing plans, pending ids, fetch routing, ledger merge and snapshots, batch files."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from matchday.operators import ingest as I
from matchday.schemas import LEDGER
from matchday.sources.ledger import EmptyLedgerError, current_ledger, read_ledger, write_ledger
from matchday.sources.raw_files import quarantine_raw_files, scan_raw_files
from tests.builders import raw_df

PAGES = "match_id string, league_name string, period string, url string, html string, fetch_ok boolean"


def test_plan_listings(spark):
    leagues = spark.createDataFrame([("Ostrineliga", "https://x.example/ost/"), ("B League", "https://x.example/b")],
                                    "league_name string, base_url string")
    got = sorted(map(tuple, I.plan_listings(leagues, ["2024-05", "2024-05", "2024-06"]).collect()))
    assert got == [("B League", "2024-05", "https://x.example/b/2024-05?filter=results"),
                   ("B League", "2024-06", "https://x.example/b/2024-06?filter=results"),
                   ("Ostrineliga", "2024-05", "https://x.example/ost//2024-05?filter=results"),
                   ("Ostrineliga", "2024-06", "https://x.example/ost//2024-06?filter=results")]
    default = I.plan_listings(leagues, as_of=dt.date(2025, 3, 1)).select("period").distinct().collect()
    assert [r.period for r in default] == ["2025-02"]


def test_pending_route_and_upsert(spark):
    listed = spark.createDataFrame(
        [("L", "2025-02", "u", 0, "a"), ("L", "2025-02", "u", 1, "a"), ("L", "2025-02", "u", 2, "b"),
         ("L", "2025-02", "u", 3, "c"), ("L", "2025-02", "u", 4, "d")],
        "league_name string, period string, url string, position int, match_id string")
    ledger = spark.createDataFrame([("c", "error", 1), ("z", "uploaded", 1)], LEDGER)
    pending = I.pending_matches(listed, ledger, "https://p/")
    assert sorted((r.match_id, r.url) for r in pending.collect()) == [("a", "https://p/a"), ("b", "https://p/b"),
                                                                      ("d", "https://p/d")]
    pages = spark.createDataFrame([("a", "L", "2025-02", "u", "<html>", True), ("a", "L", "2025-02", "u", "<html>", True),
                                   ("b", "L", "2025-02", "u", None, False), ("c", "L", "2025-02", "u", "<x>", True)], PAGES)
    outcomes = I.route_fetches(pending, pages)
    assert sorted((r.match_id, r.status) for r in outcomes.collect()) == [("a", "uploaded"), ("b", "error"),
                                                                          ("d", "error")]
    merged = I.upsert_ledger(ledger, outcomes)
    assert sorted(map(tuple, merged.collect())) == [("a", "uploaded", 2), ("b", "error", 2), ("c", "error", 1),
                                                    ("d", "error", 2), ("z", "uploaded", 1)]
    both = spark.createDataFrame([("z", "L", "p", "uploaded"), ("z", "L", "q", "error")],
                                 "match_id string, league_name string, period string, status string")
    assert I.upsert_ledger(ledger, both).where("match_id = 'z'").collect()[0].status == "error"


def test_ledger_snapshots(spark, scratch):
    root = f"{scratch}/ledger"
    assert current_ledger(spark, root).count() == 0
    first = spark.createDataFrame([("a", "uploaded", 2)], LEDGER)
    write_ledger(first, root, dt.datetime(2025, 1, 1))
    with pytest.raises(EmptyLedgerError):
        write_ledger(spark.createDataFrame([], LEDGER), root, dt.datetime(2025, 1, 2))
    assert [tuple(r) for r in current_ledger(spark, root).collect()] == [("a", "uploaded", 2)]
    second = spark.createDataFrame([("a", "uploaded", 2), ("b", "error", 2)], LEDGER)
    back = write_ledger(second, root, dt.datetime(2025, 1, 3))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, second.collect()))
    assert current_ledger(spark, root).count() == 2


def test_ledger_document_is_read_as_rows(spark, scratch):
    import os
    doc = {"identifiers": {"a": {"status": "uploaded", "version": 2},
                           "B x": {"status": "error", "version": "1"},
                           "c": {"status": "uploaded", "version": "two"},
                           "d": {"status": "error"}}}
    os.makedirs(f"{scratch}/doc")
    with open(f"{scratch}/doc/ledger.json", "w", encoding="utf-8") as f:
        json.dump(doc, f, indent=2)
    assert sorted(map(tuple, read_ledger(spark, f"{scratch}/doc").collect())) == [
        ("B x", "error", 1), ("a", "uploaded", 2), ("c", "uploaded", None), ("d", "error", None)]
    assert read_ledger(spark, f"{scratch}/missing").count() == 0


def test_quarantine(spark):
    raw = raw_df(spark, ("ok.json", "[]"), ("cut.json", '[{"match_id": "a"'), ("obj.json", '{"error": "x"}'),
                 ("cut.json", '[{"match_id": "a"'))
    got = sorted((r.file_name, r.reason) for r in quarantine_raw_files(raw).collect())
    assert got == [("cut.json", "unparseable"), ("cut.json", "unparseable"), ("obj.json", "not_array")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listed_matches_equal_a_plain_scan_of_each_distinct_page(spark, data_dir, folder):
    import re
    from collections import Counter

    import duckdb

    from matchday.operators.pages import listed_matches
    from matchday.sources import tables

    root = f"{data_dir}/{folder}"
    pattern = re.compile(r"""<li\b[^>]*?\sdata-tipo-topic-id\s*=\s*("[^"]*"|'[^']*')""", re.I | re.S)
    pages = duckdb.sql(f"SELECT DISTINCT league_name, period, url, html FROM '{root}/listing_pages.parquet' "
                       "WHERE fetch_ok AND html IS NOT NULL").fetchall()
    expected = Counter((league, period, url, i, m.group(1)[1:-1])
                       for league, period, url, html in pages
                       for i, m in enumerate(pattern.finditer(html)))
    got = Counter(tuple(r) for r in listed_matches(tables.listing_pages(spark, root)).collect())
    assert got == expected
    assert sum(expected.values()) > 0


def test_extraction_writes_the_documents_of_fetched_pending_pages(spark, data_dir):
    from collections import Counter

    from pyspark.sql import functions as F

    from matchday.operators import pages as P
    from matchday.operators.documents import match_documents
    from matchday.plans.extraction import extract_month, run_folder
    from matchday.sources import tables

    root = f"{data_dir}/sf0.01"
    run = run_folder(spark, "extract-docs")
    write_ledger(tables.ledger(spark, root), f"{run}/ledger", dt.datetime(2025, 1, 1))
    listings = tables.listing_pages(spark, root)
    periods = sorted(r.period for r in listings.select("period").distinct().collect())
    outcomes = extract_month(tables.leagues(spark, root), listings, tables.match_pages(spark, root),
                             f"{run}/ledger", f"{run}/batches", dt.datetime(2025, 1, 2), periods=periods)
    uploaded = {r.match_id for r in outcomes.where(F.col("status") == "uploaded").collect()}
    assert uploaded
    written = Counter()
    for f in scan_raw_files(spark, f"{run}/batches", glob="*.txt").collect():
        written.update(json.dumps(d, sort_keys=True) for d in json.loads(f.json_body))
    fragments = P.latest_fragments(tables.match_pages(spark, root))
    expected = Counter(json.dumps(json.loads(r.document), sort_keys=True)
                       for r in match_documents(fragments).collect() if r.match_id in uploaded)
    assert written == expected
