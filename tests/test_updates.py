"""A stored collection takes in new archives once, and survives a run that stops half-way."""

import gzip
import os

import pytest

from warcscope.plans import updates
from warcscope.session import run_dir

# Made-up pages, stored tables and archives.
PROSE = "The people of the town said that they had not been told about the plan, which was to be made by the end of the year. " * 3
FRENCH = "Les habitants de la ville ont dit que le plan ne leur avait pas été présenté, et que la mairie devait le faire pour la fin. " * 3


def record(url, body, date="2024-05-06T07:08:09Z", status="200 OK"):
    block = f"HTTP/1.1 {status}\r\nContent-Type: text/html\r\n\r\n<html><body><p>{body}</p></body></html>".encode()
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: {url}\r\nWARC-Date: {date}\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n")


@pytest.fixture
def collection(spark, tmp_path):
    store = os.path.join(run_dir(spark, "update-test"), "store")
    pages = [("h1", 20230101000000, "old.example", "http://old.example/1"), ("h2", 20230101000001, "old.example", "http://old.example/2"),
             ("h0", 20240101000000, "late.example", "http://old.example/1")]
    texts = [("h1", PROSE, 1), ("h2", PROSE + "harbour ship", 1)]
    vocab = spark.createDataFrame([("Q1", "harbour"), ("Q2", "orchard")], "qid string, pref_label string")
    updates.start_store(spark, store, spark.createDataFrame(pages, updates.WEBPAGES_SCHEMA), spark.createDataFrame(texts, updates.CONTENT_SCHEMA),
                        spark.createDataFrame([("h1", "Q1", 0.5, 1)], updates.SCORES_SCHEMA), vocab)
    (tmp_path / "2024").mkdir()
    (tmp_path / "2024" / "a.warc.gz").write_bytes(
        record("http://new.example/good", "not found " + PROSE, status="404 Not Found", date="2024-01-01T00:00:00Z")
        + record("http://new.example/good", PROSE + " orchard harbour") + record("http://new.example/good", PROSE, date="2024-09-01T00:00:00Z")
        + record("http://old.example/2", PROSE + " changed") + record("http://new.example/fr", FRENCH))
    examples = spark.createDataFrame([], "hash string, qid string, indexer string")
    return str(tmp_path), store, vocab, examples


def pages_of(frame):
    return {x.url: (x.crawl_date, x.domain, x.added) for x in frame.collect()}


def test_new_archives_are_added_once(spark, collection, tmp_path):
    archives, store, *tables = collection
    old = {"http://old.example/1": (20230101000000, "old.example", False), "http://old.example/2": (20230101000001, "old.example", False)}
    first = pages_of(updates.update_collection(spark, archives, store, *tables))
    assert first == old | {"http://new.example/good": (20240506070809, "new.example", True)}
    scores = [tuple(x)[:3] for x in updates.stored_table(spark, store, "scores").collect()]
    assert ("h1", "Q1", 0.5) in scores and {x[1] for x in scores} == {"Q1", "Q2"}
    assert len({x[0] for x in scores}) == 3 and sum(x[0] == "h1" for x in scores) == 1
    sites, labels = updates.summaries(spark, store)
    assert {x.domain for x in sites.collect()} == {"old.example", "new.example"} and labels.count() == 2

    again = updates.update_collection(spark, archives, store, *tables)
    assert not any(x[2] for x in pages_of(again).values()) and len(pages_of(again)) == 3
    assert updates.stored_table(spark, store, "scores").count() == len(scores)

    (tmp_path / "b.warc.gz").write_bytes(record("http://new.example/b", PROSE) + record("http://new.example/cut", PROSE)[:60])
    last = pages_of(updates.update_collection(spark, os.path.join(archives, "*.gz"), store, *tables))
    assert [url for url, x in last.items() if x[2]] == ["http://new.example/b"] and len(last) == 4
    assert [(os.path.basename(x.path), x.captures) for x in updates.ended_early(spark, store).collect()] == [("b.warc.gz", 1)]


def test_a_stopped_run_leaves_no_trace(spark, collection, monkeypatch):
    archives, store, *tables = collection
    with monkeypatch.context() as patch:
        patch.setattr(updates, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            updates.update_collection(spark, archives, store, *tables)
    assert len(pages_of(updates.collection_pages(spark, store))) == 2
    assert len(pages_of(updates.update_collection(spark, archives, store, *tables))) == 3


def test_removed_sites_stay_out(spark, collection):
    archives, _, vocab, examples = collection
    store = os.path.join(run_dir(spark, "update-test"), "store")
    empty = [spark.createDataFrame([], updates.STORED[x]) for x in ("webpages", "page_content", "scores")]
    updates.start_store(spark, store, *empty, vocab, spark.createDataFrame([("NEW.example",)], "site string"))
    for _ in range(2):
        pages = pages_of(updates.update_collection(spark, archives, store, vocab, examples))
        assert list(pages) == ["http://old.example/2"]
