"""Apportionment against seat-by-seat dealing, and mixes against their targets."""

import random

import pytest

from clickcredit.llm import source_mix
from clickcredit.llm.source_mix import highest_quotients, mix_sources, targets


def test_seats_match_dealing_one_by_one():
    rng = random.Random(5)
    for _ in range(200):
        votes = [rng.choice([0, rng.random() * 10, rng.randint(1, 2000)]) for _ in range(rng.randint(1, 30))]
        seats = rng.randint(0, 400)
        held = [0] * len(votes)
        for _ in range(seats if sum(votes) else 0):
            held[max(range(len(votes)), key=lambda i: (votes[i] / (2 * held[i] + 1), -i))] += 1
        assert highest_quotients(votes, seats) == held


def test_excess_is_shared_again():
    assert targets([100, 10, 0], [1, 2, 3]) == pytest.approx([80, 30, 0])
    assert targets([], []) == [] and targets([0, 0], [1, 2]) == [0, 0]
    assert sum(targets([5, 900, 40, 3000], [1, 2, 3, 1])) == pytest.approx(3945)


def test_mix_is_near_its_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARD", 20_000)
    rng = random.Random(6)
    names = [None, "a", "b", "Z", "é"]
    rows = [(i, rng.choices(names, [1, 20, 3, 3, 1])[0], rng.choice([None, 0, rng.randint(1, 300)]), 1) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, size int, target int").repartition(5)
    got = mix_sources(docs, "size").collect()
    again = mix_sources(docs.repartition(3), "size").collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str) and len(got) == len(rows)
    for name in names:
        own = [r for r in got if r.source == name]
        assert {r.source_size for r in own} == {sum(r["size"] or 0 for r in own)}
        taken, target = sum(r.copies * (r["size"] or 0) for r in own), own[0].target
        assert abs(taken - target) <= 0.03 * target + 300, name
        assert all(0 <= r.copies <= 3 for r in own)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id int, source string, size int"), "size").count() == 0
