"""Quality rules, classifiers and benchmark search."""

import re
from collections import Counter

import pytest

from conftest import data_root
from warcscope.llm import decontaminate, language_id, quality_rules, queries


def counted(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(k, k + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_measures_of_odd_texts(odd_rows, prose):
    repeated = prose(20) + "\n" + "menu | home | menu | home\n" * 5 + "a b c a b c a b\n \n \n \n"
    for text in [repeated, "a a a a", *[x for _, x in odd_rows if x is not None]]:
        assert quality_rules.measure(text)[:5] == counted(text)
    assert not any(quality_rules.measure(None))


def test_rules_keep_prose_and_reject_junk(spark, documents, prose):
    # The junk is made up: symbols, shouting and one line over and over.
    junk = ["#### $$$$ %%%% |||| " * 30, "BUY NOW!! CLICK HERE!! " * 40, "home | about | contact\n" * 60, "too short"]
    rows = [(k, prose(200)) for k in range(300)] + [(1000 + k, x) for k, x in enumerate(junk * 5)]
    kept = {x["doc_id"] for x in quality_rules.judge(spark, documents(rows)).filter("kept").collect()}
    assert kept == set(range(300))


def held_out_accuracy(found, column: str, truth: str) -> float:
    rows = found.filter(f"held_out and {truth} is not null").selectExpr(f"avg(cast({column} = {truth} as double))").first()
    return rows[0]


def test_language_of_held_out_texts(spark):
    root = data_root("sf0.01")
    found = queries.languages(spark, root).join(queries.table(spark, root, "documents").select("doc_id", "lang"), "doc_id")
    assert held_out_accuracy(found.filter("lang_pred != 'und'"), "lang_pred", "lang") > 0.95


def test_languages_with_short_or_repeated_texts_are_learned(spark):
    rows = [(k, "de", "der Hund und die Katze") for k in range(3)] + [(9, "en", "the cat and the dog " * 20)] * 5000 + [(10, "fr", "x"), (11, "fr", "le chat " * 40)]
    found = language_id.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, lang string, text string"), each=1)
    assert found["de"] == [b"der hund und die katze"] and found["en"] == [b"the cat and the dog " * 20]
    assert found["fr"] == [b"le chat " * 40 + b"\nx"]


def test_close_languages_are_not_confident():
    same = language_id.Languages({"a": [b"one two three four five " * 20], "b": [b"one two three four five " * 20]})
    assert not same.predict("one two three four", 0.01)[2]
    assert same.predict("12 + 7", 0.01) == ("und", 0.0, False)


def test_quality_of_held_out_texts(spark):
    root = data_root("sf0.01")
    found = queries.quality_scores(spark, root).join(queries.table(spark, root, "labels"), "doc_id")
    assert held_out_accuracy(found, "predicted", "quality") > 0.85


def benchmark_by_hand(text: str, items: dict[str, str], window: int = 10) -> tuple[int, int, list[str]]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    words, hit, found = split(text), set(), set()
    for item, other in items.items():
        other = split(other)
        for k in range(max(1, len(other) - window + 1) if other else 0):
            part = other[k:k + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def test_benchmark_passages(spark, documents, prose):
    items = {"a": prose(40), "b": prose(9), "c": "Solo", "d": "", "e": "go go go go go go go go go go go"}
    b = items["a"].split()
    texts = {1: prose(50) + " " + items["a"].upper() + "! " + prose(5), 2: " ".join(b[3:14]), 3: " ".join(b[:9]), 4: items["b"] + " solo; " + prose(3),
             5: "go " * 30, 6: " ".join(b[:5]), 7: " ".join(b[5:10]), 8: prose(100)}
    found = decontaminate.find_benchmark(spark, documents(list(texts.items())), spark.createDataFrame(list(items.items()), "item_id string, text string"))
    assert {x["doc_id"]: (x["n_words"], x["n_hit"], x["items"]) for x in found.collect()} == {k: benchmark_by_hand(t, items) for k, t in texts.items()}


def test_proximity(spark, documents):
    docs = documents([(1, "red green small blue"), (2, "red green and then some more blue")])
    items = spark.createDataFrame([("a", "red green blue")], "item_id string, text string")
    near = decontaminate.find_benchmark(spark, docs, items, slop=1)
    assert {x["doc_id"]: x["n_hit"] for x in near.collect()} == {1: 4, 2: 0}
    phrase = spark.createDataFrame([("a", "foo bar")], "item_id string, text string")
    side_by_side = documents([(1, "x foo"), (2, "foo bar"), (3, "bar x")]).coalesce(1)
    near = decontaminate.find_benchmark(spark, side_by_side, phrase, slop=1)
    assert {x["doc_id"]: x["n_hit"] for x in near.collect()} == {1: 0, 2: 2, 3: 0}


def test_large_benchmark_is_refused(spark, documents):
    items = spark.createDataFrame([("a", "red green blue")], "item_id string, text string")
    with pytest.raises(ValueError, match="parts"):
        decontaminate.find_benchmark(spark, documents([]), items, largest_benchmark=3)
