"""Vectors of unequal length are refused; scores are exact at any size of the values, and fast."""

import time

import numpy as np
import pytest

from roadflow.llm.topk import Postings, top_products


def test_unequal_lengths_fail(spark):
    rows = [(1, [1.0] * 7), (2, [1.0] * 9)]   # together as long as two vectors of 8
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="differ in their number of components"):
        top_products(vectors, vectors).collect()


@pytest.mark.parametrize("most", [3, 40, 5_000, 2**22, 2**28])
def test_scores_are_exact(most):
    draw = np.random.default_rng(most)
    vectors = draw.integers(-most, most + 1, (500, 24)) * (draw.random((500, 24)) < np.linspace(0, 1, 24))
    asked = np.arange(0, 500, 7)
    scores = Postings(np.arange(500), vectors).scores(vectors[asked])
    assert (scores == vectors[asked] @ vectors.T).all()


def test_a_search_takes_little_longer_than_sorting_the_scores():
    draw = np.random.default_rng(1)
    vectors = draw.integers(-30, 31, (2048, 64))
    block = Postings(np.arange(2048), vectors)

    def seconds(step):
        start = time.process_time()
        for _ in range(5):
            step()
        return time.process_time() - start
    scores = vectors[:256] @ vectors.T
    assert seconds(lambda: block.scores(vectors[:256])) < 2 * seconds(lambda: np.sort(scores.astype(float), axis=1, kind="stable"))
