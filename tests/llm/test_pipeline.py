"""The corpus pipeline: each stage removes what it is for, and leaves clean documents."""

import pytest

import corpus_pipeline


@pytest.fixture
def tables(spark, documents, prose, tmp_path):
    passage, item = prose(70), prose(30)
    clean = {k: prose(150) for k in range(60)}
    # Made-up cases: junk, an exact and a near copy, a shared passage, and a benchmark item.
    planted = {100: "win $$$ now ### " * 50, 101: clean[1], 102: clean[2] + " more", 103: prose(80) + ".\n" + passage, 104: prose(80) + ".\n" + passage,
               105: prose(60) + " " + item + " " + prose(60), 106: None, 107: ""}
    documents(list({**clean, **planted}.items())).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages(spark, tables, tokenizers):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, tables)
        assert left.columns == docs.columns
        left.write.parquet(f"{tables}/after-{len(gone)}")
        left = spark.read.parquet(f"{tables}/after-{len(gone)}")
        before, after = ({x["doc_id"] for x in table.select("doc_id").collect()} for table in (docs, left))
        gone.append(before - after)
        docs = left
    copies = gone.pop(1)
    assert len(copies) == len(copies & {1, 101}) + len(copies & {2, 102}) == 2 and copies not in ({1, 101}, {2, 102})
    assert gone == [{100, 106, 107}, set(), {105}]
    texts = {x["doc_id"]: x["text"] for x in docs.collect()}
    assert len(texts[103].split()) == 150 and len(texts[104].split()) < 90
    packed = {x[0] for x in corpus_pipeline.run(spark, tables).select("doc_id").collect()}
    assert packed == set(texts)
