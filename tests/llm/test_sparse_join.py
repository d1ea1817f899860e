"""The join against Spark's own, with a bit table so small that keys clash."""

import pytest

from clickcredit.llm import sparse_join


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize("slots", [128, 1 << 24])
def test_same_rows_as_a_plain_join(spark, monkeypatch, how, slots):
    monkeypatch.setattr(sparse_join, "SLOTS", slots)
    rows = spark.createDataFrame([(i % 300 if i % 50 else None, str(i)) for i in range(500)], "id int, text string")
    for keys in (range(0, 400, 7), []):
        few = spark.createDataFrame([(k, -k) for k in keys], "id long, mark long")
        got = sparse_join.join_few(rows, few, "id", how)
        expected = rows.join(few, "id", how)
        assert got.columns == expected.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
