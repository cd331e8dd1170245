"""The mix takes every row at its source's rate, whatever its doc_id. All rows are made up."""

from __future__ import annotations

from arrivals_engine.llm import mixing


def test_rows_without_an_id_and_with_a_repeated_one_are_mixed(spark):
    ids = [None] * 200 + [7] * 200 + list(range(1000, 1200))
    rows = [(doc_id, "some words here", "a", place) for place, doc_id in enumerate(ids)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, number int")
    mixed = mixing.mix(documents)
    assert mixed.columns == documents.columns
    taken = {}
    for row in mixed.collect():
        taken[row.number] = taken.get(row.number, 0) + 1
    assert max(taken.values()) <= 2
    # 150 % of all words, from every kind of row alike
    for part in range(3):
        assert 280 <= sum(n for place, n in taken.items() if place // 200 == part) <= 320
    assert abs(sum(taken.values()) - 900) <= 1
