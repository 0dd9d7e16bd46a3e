"""Near-duplicate groups and benchmark passages against brute force, on made-up texts."""

import random

import numpy as np
import pytest

from shoplens.llm import decontaminate, simhash
from shoplens.llm.components import connect, local_components
from shoplens.llm.decontaminate import find_leaks


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(3)
    out = set()
    for base in rng.integers(0, 1 << 63, 25):
        for _ in range(int(rng.integers(1, 60))):
            value = int(base)
            for _ in range(int(rng.integers(0, 4))):
                value ^= 1 << int(rng.integers(0, 64))
            out.add(value)
    return np.array(sorted(out), np.uint64)


def brute_components(values):
    close = [
        (np.array([i]), np.array([j])) for i in range(len(values)) for j in range(i)
        if (int(values[i]) ^ int(values[j])).bit_count() <= 2
    ]
    label = local_components(len(values), close)
    signed = values.view(np.int64)
    return {int(signed[i]): int(signed[label == label[i]].min()) for i in range(len(values))}


@pytest.mark.parametrize("tile", [2048, 15])
def test_components_equal_those_of_all_pairs(spark, values, tile, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile)
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "simhash long")
    found = {r.node: r.root for r in connect(simhash.link_fingerprints(df, 2)).collect()}
    for value, root in brute_components(values).items():
        assert found.get(value, value) == root


def test_odd_texts_group(spark):
    long = " ".join(f"word{k}" for k in range(30_000))
    rows = [(5, None), (3, " \n"), (9, "A b\tc d"), (7, "a B c  d"), (8, long), (None, "a b c d"), (8, long)]
    found = simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = sorted((r.doc_id is None, r.doc_id, r.component_id) for r in found)
    assert groups == [(False, 3, 3), (False, 5, 3), (False, 7, 7), (False, 8, 8), (False, 8, 8), (False, 9, 7), (True, None, 7)]
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_equal_those_of_all_alignments(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(300)]
    items = [(i, [rng.choice(words) for _ in range(rng.randrange(5, 40))]) for i in range(30)]
    docs = []
    for d in range(120):
        text = [rng.choice(words) for _ in range(rng.randrange(0, 120))]
        if d % 2:
            part = [w if rng.random() > 0.15 else rng.choice(words) for w in rng.choice(items)[1][rng.randrange(4):]]
            at = rng.randrange(len(text) + 1)
            text[at:at] = part
        docs.append((d, text))
    want = set()
    for d, text in docs:
        for i, item in items:
            size = min(13, len(item))
            changed = 3 if size == 13 else 2 if size >= 11 else 1
            for shift in range(-len(item), len(text)) if len(item) >= 8 else ():
                same = [0 <= k + shift < len(text) and text[k + shift] == w for k, w in enumerate(item)]
                if any(sum(same[k : k + size]) >= size - changed for k in range(len(item) - size + 1)):
                    want.add((d, i))
    left = spark.createDataFrame([(d, " ".join(t).upper()) for d, t in docs] + [(500, None), (None, "x")], "doc_id long, text string")
    right = spark.createDataFrame([(i, " \n".join(t)) for i, t in items] + [(99, None)], "item_id long, text string")
    found = find_leaks(left, right).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want) > 20


def test_a_common_phrase_leaves_no_candidates(spark, monkeypatch):
    # Made-up texts and items that share one phrase and nothing else.
    stored = []
    monkeypatch.setattr(decontaminate, "write_table", lambda df, path, write=decontaminate.write_table: stored.append(write(df, path)) or stored[-1])
    rng = random.Random(5)

    def around(k, side):
        return " ".join(f"{side}{k}_{rng.randrange(10**6)}" for _ in range(12))

    docs = [(k, f"{around(k, 'a')} at the end of the {around(k, 'b')}") for k in range(300)] + [(999, f"x y {around(5, 'q')} at the end of the day")]
    items = [(k, f"{around(k, 'c')} at the end of the {around(k, 'd')}") for k in range(50)] + [(77, docs[-1][1][4:])]
    left, right = (spark.createDataFrame(rows, f"{key} long, text string") for rows, key in ((docs, "doc_id"), (items, "item_id")))
    assert [(r.doc_id, r.item_id, r.start) for r in find_leaks(left, right).collect()] == [(999, 77, 2)]
    assert stored[-1].count() < 30
