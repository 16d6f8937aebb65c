"""Repeated strings, repeated passages and near-duplicates against brute force."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

import numpy as np
from pyspark.sql import functions as F
from warcscope.llm import near_dedup, sentence_spans, suffix_dedup


def strip_repeats(texts: dict[int, str], length: int, keep_first: bool) -> dict[int, tuple]:
    places = defaultdict(list)
    for doc in sorted(texts):
        data = texts[doc].encode()
        for k in range(len(data) - length + 1):
            places[data[k:k + length]].append((doc, k))
    gone = defaultdict(set)
    for where in places.values():
        for doc, k in where[1:] if keep_first else where if len(where) > 1 else ():
            gone[doc].update(range(k, k + length))
    return {doc: (len(t.encode()), len(gone[doc]), sum(k - 1 not in gone[doc] for k in gone[doc]),
                  bytes(b for k, b in enumerate(t.encode()) if k not in gone[doc])) for doc, t in texts.items()}


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("largest", [10_000, 1])
def test_repeated_strings(spark, documents, prose, keep_first, largest):
    shared, other = prose(60), prose(50)
    texts = {1: prose(40) + shared + prose(30), 2: shared[7:] + "é" + prose(20) + other, 3: other[:230] + prose(5) + other[20:] + other[:210],
             4: "ab" * 300, 5: prose(100), 6: shared, 7: shared, 8: "z" * 199, 9: "z" * 200, 10: "ü" * 150, 11: "b" + "ab" * 150}
    found = suffix_dedup.remove_repeated_strings(spark, documents(list(texts.items())), 200, keep_first, largest).collect()
    assert {x["doc_id"]: (x["n_bytes"], x["n_removed"], x["n_spans"], bytes(x["kept"])) for x in found} == strip_repeats(texts, 200, keep_first)


def test_different_strings_with_alike_hashes_stay(spark, documents):
    # Pairs whose ends have the same upper half of their hash, after one common line.
    numbers = [188047, 354767, 33126, 126197, 4817, 368696]
    texts = [(k, "All rights reserved. " * 9 + f"{k:011d}") for k in numbers]
    found = suffix_dedup.remove_repeated_strings(spark, documents(texts), 200, keep_first=False).collect()
    assert {x["doc_id"]: bytes(x["kept"]).decode() for x in found} == dict(texts)


def test_repeated_passages(spark, documents, prose):
    passage = prose(60)
    texts = {1: "Alpha begins here. " + prose(30) + ".\n" + passage, 2: passage + "\nBeta goes on alone.", 3: prose(12) + ".\n" + passage + "\n" + prose(15),
             4: prose(80)}
    docs = documents(list(texts.items()))
    found = {x["doc_id"]: x for x in sentence_spans.remove_repeated_passages(spark, docs).collect()}
    assert found[1]["text"] == texts[1] and found[4]["text"] == texts[4]
    assert found[2]["text"].strip() == "Beta goes on alone."
    middle = passage.split()[8:-8]
    assert not set(zip(middle, middle[1:], middle[2:])) & set(zip(*(found[3]["text"].split()[k:] for k in range(3))))
    assert found[3]["text"].split()[:8] == texts[3].split()[:8] and found[3]["text"].split()[-10:] == texts[3].split()[-10:]
    assert found[3]["version"] == "x"


def test_repeated_passages_are_cut_once_for_all_uses(spark, documents, prose):
    found = sentence_spans.remove_repeated_passages(spark, documents([(1, prose(60)), (2, prose(60))]))
    kept = found.filter((F.col("n_removed_bytes") == 0) | F.col("text").rlike(r"\S"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_repeated_passages_in_mid_sentence(spark, documents, prose):
    plain = lambda count: prose(count).replace(".", "")
    texts, passages = {}, {}
    for k in range(60):
        passages[k] = plain(51)
        texts[2 * k] = f"{plain(k % 23 + 1)} {passages[k]} {plain(k % 17 + 1)}"
        texts[2 * k + 1] = f"{plain(k % 19 + 1)} {passages[k]} {plain(k % 29 + 1)}"
    found = {x["doc_id"]: x["text"] for x in sentence_spans.remove_repeated_passages(spark, documents(list(texts.items()))).collect()}
    for k, passage in passages.items():
        before, after = texts[2 * k + 1].split(passage)
        assert found[2 * k] == texts[2 * k]
        assert found[2 * k + 1].startswith(before) and found[2 * k + 1].endswith(after)
        assert len(found[2 * k + 1].split()) <= len(texts[2 * k + 1].split()) - 30


def shingles(text: str) -> Counter:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
    return Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def classes_of(texts: dict[int, str]) -> dict[int, int]:
    sets, root = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            either = sum((sets[a] | sets[b]).values())
            if a < b and either and sum((sets[a] & sets[b]).values()) >= 0.8 * either and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_near_duplicates(spark, documents, prose):
    texts = {}
    for base in range(12):
        words = prose(150).split()
        for copy in range(5):  # ever more words changed, so that some copies are only linked through others
            at = int(hashlib.md5(f"{base} {copy}".encode()).hexdigest(), 16) % 120
            words = words[:at] + ["changed"] * (1 if copy % 2 else 2) + words[at + 1:]
            texts[len(texts)] = " ".join(words) if copy else " ".join(words).upper()
    texts |= {100: "one two three", 101: "One, two; three!", 102: "", 103: "again and again " * 40, 104: "again and again " * 48, 105: "again and again " * 90}
    found = near_dedup.near_duplicates(spark, documents(list(texts.items()))).collect()
    assert {x["doc_id"]: x["class_id"] for x in found} == classes_of(texts)
    assert all(x["kept"] == (x["doc_id"] == x["class_id"]) for x in found)


def changes_from(spark, texts, hub, root):
    """Made-up sets of items as their differences from one of them."""
    rows = [(-1, k, root(k), len(items), len(hub), len(items ^ hub), x) for k, items in texts.items() for x in items ^ hub]
    return spark.createDataFrame(rows, near_dedup.DIFFERENCES)


def test_rare_changes_find_all_partners(spark):
    rng = np.random.default_rng(9)
    hub = set(range(200))
    texts = {k: hub - set(rng.choice(200, n, False).tolist()) | set(range(1000 * k + 1000, 1000 * k + 1000 + n)) for k, n in enumerate(rng.integers(2, 60, 90).tolist())}
    for k in range(90, 150):  # others that are made from each of the first ones
        source = sorted(texts[k - 90])
        texts[k] = set(source[int(rng.integers(0, 30)):]) | set(range(1000 * k + 1000, 1000 * k + 1000 + int(rng.integers(0, 30))))
    root = {k: 0 if len(x & hub) >= 0.8 * len(x | hub) else k + 1 for k, x in texts.items()}
    alike = {(a, b) for a in texts for b in texts if a > b and root[a] != root[b] and len(texts[a] & texts[b]) >= 0.8 * len(texts[a] | texts[b])}
    found = {tuple(x) for x in near_dedup.rare_partners(changes_from(spark, texts, hub, root.get), 0.8).collect()}
    assert len(alike) > 30 and alike <= found and len(found) < 10 * len(alike)


def test_copies_with_edits_of_their_own_are_not_compared(spark):
    texts = {k: {y for y in range(200) if (y + k) % 7} | set(range(1000 * k + 1000, 1000 * k + 1029)) for k in range(300)}
    assert near_dedup.rare_partners(changes_from(spark, texts, set(range(200)), int), 0.8).count() == 0


def test_signature_agrees_as_often_as_texts_are_alike(prose):
    import numpy as np
    rng = np.random.default_rng(5)
    items = rng.integers(0, 2**63, 400).astype(np.uint64)
    left, right = rng.integers(1, 9, 400), rng.integers(1, 9, 400)
    agree = near_dedup.signature(items, left, 4000) == near_dedup.signature(items, right, 4000)
    assert abs(agree.mean() - np.minimum(left, right).sum() / np.maximum(left, right).sum()) < 0.04


def test_nearest_smaller_positions_match_a_plain_search():
    rng = np.random.default_rng(5)
    for order in (np.append(np.arange(1, 40), 0), rng.permutation(60), np.arange(30)[::-1]):
        shared = rng.integers(3, 9, len(order))
        wanted = []
        for k in range(len(order)):
            before = [j for j in range(k) if order[j] < order[k]]
            least = min(shared[before[-1] + 1:k + 1]) if before else 0
            wanted.append(least if least >= 4 else 0)
        assert suffix_dedup.nearest_smaller(order, shared, 4).tolist() == wanted
