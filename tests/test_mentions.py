"""Which texts name which subjects."""

import pytest

from warcscope.operators.mentions import mention_audit
from warcscope.plans import subjects
from warcscope.session import run_dir

from conftest import assert_same_rows, data_root, duck_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, sf):
    root = data_root(sf)
    assert_same_rows(subjects.subject_mention_audit(spark, root), *duck_rows(root, subjects.SUBJECT_MENTION_AUDIT_SQL))


def test_phrases_inside_longer_ones_and_across_punctuation(spark):
    texts = spark.createDataFrame([("a", "The NEW York-Times, (new) again"), ("b", "york new times new\nYORK"), ("c", "Éclair new.york_times"), ("d", "")],
                                  "hash string, text string")
    vocab = [("Q1", "New York"), ("Q2", "new york times"), ("Q3", "York"), ("Q4", "eclair"), ("Q5", "éclair"), ("Q6", "--"), ("Q7", "NEW  york"),
             ("Q8", "new new"), ("Q9", "unknown york")]
    scores = spark.createDataFrame([("a", "Q1"), ("d", "Q1"), ("d", "Q6"), ("gone", "Q4"), ("b", "Q2")], "hash string, qid string")
    found = mention_audit(spark, texts, scores, spark.createDataFrame(vocab, "qid string, pref_label string"), run_dir(spark, "mention-test"))
    assert {x.qid: tuple(x)[2:] for x in found.collect()} == {
        "Q1": (3, 2, 1), "Q2": (2, 1, 0), "Q3": (3, 0, 0), "Q5": (1, 0, 0), "Q6": (0, 1, 0), "Q7": (3, 0, 0)}
