"""Links and components of vectors against all pairs."""

import math

import numpy as np
import pytest

from roadlens.llm.vector_duplicates import same_step, table_plan, vector_classes

SCHEMA = "vec_id long, embedding array<float>, label int, node long, root string"


def table(spark, rows):
    """Vectors with extra columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, v, label, 7, "x") for i, v, label in rows], SCHEMA)


def brute(rows, least=0.93):
    """Links and smallest reachable id per place, over all pairs."""
    def unit(v):
        if v is None or not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, np.float32).astype(float)
        return v / np.linalg.norm(v)

    units = [unit(v) if label is not None else None for _, v, label in rows]
    near = [[b for b in range(len(rows)) if a != b and units[a] is not None and units[b] is not None
             and rows[a][2] == rows[b][2] and len(units[a]) == len(units[b]) and units[a] @ units[b] >= least]
            for a in range(len(rows))]
    found = []
    for a in range(len(rows)):
        seen, waiting = {a}, [a]
        while waiting:
            for b in near[waiting.pop()]:
                if b not in seen:
                    seen.add(b)
                    waiting.append(b)
        smallest = min(rows[b][0] for b in seen)
        found.append((rows[a][0], len(near[a]), smallest, rows[a][0] == smallest))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(0)
    vectors = []
    for _ in range(12):
        centre = r.normal(size=32)
        vectors += [(centre + r.normal(size=32) * spread).tolist() for spread in (0, 0.05, 0.1, 0.15, 0.2, 0.2)]
    # A chain whose ends are linked only through those between.
    first, second = np.eye(32)[:2]
    vectors += [(first * math.cos(0.3 * k) + second * math.sin(0.3 * k)).tolist() for k in range(5)]
    vectors += [vectors[0]] * 30 + [(np.array(vectors[1]) * 3).tolist(), [1.0, 2.0], [1.0, 2.1], [-0.0, 1.0], [0.0, 1.0]]
    vectors += [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31]
    order = r.permutation(len(vectors))
    return [(int(i), v, [1, 1, 1, 2, None][i % 5] if i % 7 == 0 else 1) for i, v in zip(order, vectors)]


def test_links_and_components_equal_all_pairs(spark, rows):
    # So many tables that no link of the test is missed.
    for part in (1024, 8):
        found = vector_classes(table(spark, rows), missed=1e-9, part=part)
        assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
        assert sorted(map(tuple, found.collect())) == brute(rows)


def test_empty_tables_and_null_ids(spark, rows):
    assert vector_classes(table(spark, []).limit(0)).count() == 0
    found = vector_classes(table(spark, [(None, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (4, [1.0, 0.0], 1)])).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(4, 0, 4, True)] + [(None, 0, None, True)] * 2, key=str)


def test_few_links_are_missed_at_the_least_cosine(spark):
    r = np.random.default_rng(1)
    pairs = []
    for k in range(400):
        a, b = np.linalg.qr(r.normal(size=(32, 2)))[0].T
        angle = math.acos(0.9301)
        pairs += [(2 * k, a.tolist(), 0), (2 * k + 1, (a * math.cos(angle) + b * math.sin(angle)).tolist(), 0)]
    assert vector_classes(table(spark, pairs)).filter("n_links > 0").count() >= 0.97 * len(pairs)


def test_steps_are_shared_as_often_as_planned():
    r = np.random.default_rng(2)
    at, offset = r.normal(size=200_000) * 0.5, r.random(200_000)
    assert np.mean(np.floor(offset) == np.floor(at / 2 + offset)) == pytest.approx(same_step(0.5), abs=0.01)
    few, many = table_plan(1_000, 0.93, 0.01, 0.2), table_plan(1_000_000, 0.93, 0.01, 0.2)
    assert few[0] < many[0] and few[1] < many[1]
