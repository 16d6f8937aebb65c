"""The grid of cut-offs for suggested subjects."""

import pytest

from conftest import assert_same_rows, data_root, duck_rows
from warcscope.operators.subjects import cutoff_grid
from warcscope.plans import subjects


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_grid_matches_sql(spark, tables):
    root = data_root(tables)
    assert_same_rows(subjects.tune_subject_cutoff(spark, root), *duck_rows(root, subjects.TUNE_SUBJECT_CUTOFF_SQL))


def test_best_cutoff_and_no_examples(spark):
    scores = spark.createDataFrame([("a", "Q1", 0.9), ("a", "Q2", 0.35), ("a", "Q3", 0.35), ("b", "Q1", 1.0)], "hash string, qid string, score double")
    examples = spark.createDataFrame([("a", "Q1"), ("a", "Q2"), ("a", "Q2"), ("c", "Q1")], "hash string, qid string")
    grid = {x[:2]: x for x in map(tuple, cutoff_grid(scores, examples).collect())}
    assert len(grid) == 100 and grid[2, 35] == (2, 35, 2, 2, 1.0, 1.0, 1.0, True)
    assert grid[3, 35][2:4] == (3, 2) and grid[5, 95][2:5] == (0, 0, None)
    assert sum(x[-1] for x in grid.values()) == 1
    assert cutoff_grid(scores, examples.filter("hash = 'c'")).count() == 0
