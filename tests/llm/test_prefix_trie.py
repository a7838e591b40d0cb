"""The trie of conversation prefixes against one built in memory (all turns are made up for the test)."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from adspark.llm import prefix_trie
from adspark.operators.ordered_groups import OrderedGroups


def _expected(talks):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        last = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * last + sum(saved[c] for c in children[node])
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                     leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def _talks(seed, n):
    """Conversations that branch off from few openings; some are copies, one is long, some have no turns."""
    r = random.Random(seed)
    talks = {1_000_000 - k: [("user", "hello é")] * (k % 3) + [(r.choice("ab"), r.choice(["", "x", "yy"]))
                                                            for _ in range(r.randint(0, 5))] for k in range(n)}
    talks[3] = [("user", f"turn {k}") for k in range(600)]
    talks[20_000] = talks[3][:599]
    return talks | {k: [("user", "copy"), ("assistant", "")] for k in range(5, 400)} | {77_777: []}


@pytest.mark.parametrize("cells", [prefix_trie.MOST_CELLS, 64])
def test_trie_agrees_with_one_in_memory(spark, monkeypatch, cells):
    # With few cells the sketch proves nothing, and every prefix is grouped exactly.
    monkeypatch.setattr(prefix_trie, "MOST_CELLS", max(cells, prefix_trie.SLICE // 2))
    if cells == 64:
        monkeypatch.setattr(prefix_trie.Sketch, "may_repeat", lambda self, p1, p2: np.ones(len(p1), bool))
    talks = _talks(1, 300)
    rows = [(c, k or None, role, text or None, "x", 1) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    frame = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x", 1)],
                                  "conv_id long, turn long, role string, text string, p1 string, depth int")
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,), (3,)], "conv_id long")
    got = prefix_trie.prefix_trie(frame, ids)
    assert sorted(map(tuple, got.collect()), key=repr) == _expected(talks)


def test_prefixes_that_the_sketch_takes_for_shared_by_mistake_are_kept(spark, monkeypatch):
    def crowded(prefixes, count=prefix_trie.count_prefixes):
        # Half of all cells look as if they were met again, so a quarter of the single prefixes is not proven single.
        sketch = count(prefixes)
        sketch.repeated |= np.random.default_rng(4).integers(0, 256, len(sketch.repeated), np.uint8)
        return sketch

    monkeypatch.setattr(prefix_trie, "count_prefixes", crowded)
    talks = {c: [("user", f"turn {k} of {c if k > 1 else c % 3}") for k in range(c % 9 + 1)] for c in range(90)}
    frame = spark.createDataFrame([(c, k, *turn) for c, turns in talks.items() for k, turn in enumerate(turns)],
                                  "conv_id long, turn long, role string, text string")
    assert sorted(map(tuple, prefix_trie.prefix_trie(frame).collect()), key=repr) == _expected(talks)


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 1, "user", "a"), (1, 1, "user", "a"), (2, 1, "user", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted(tuple(r)[:6] for r in prefix_trie.prefix_trie(frame).collect())
    assert got == [(1, 0, None, 2, 1, 1), (1, 1, 1, 2, 1, 1), (1, 2, 1, 1, 0, 1)]
    assert prefix_trie.prefix_trie(frame.limit(0)).count() == 0
    silent = prefix_trie.prefix_trie(frame.limit(0), frame.select("conv_id")).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in silent] == [(1, 0, 2, 1)]


def test_sketch_never_calls_a_repeated_prefix_single(spark):
    r = np.random.default_rng(3)
    once, twice = (r.integers(-2 ** 63, 2 ** 63 - 1, (n, 2)).tolist() for n in (4000, 500))
    sketch = prefix_trie.count_prefixes(spark.createDataFrame(once + twice + twice, "p1 long, p2 long").repartition(7))
    assert sketch.may_repeat(*np.array(twice).T.copy()).all()
    assert sketch.may_repeat(*np.array(once).T.copy()).mean() < 0.01


def test_running_totals_of_a_group_that_spans_ranges(spark):
    frame = spark.createDataFrame([(k % 50 == 0, k) for k in range(3000)], "g boolean, k int")
    groups = OrderedGroups(frame.selectExpr("int(g) as g", "k"), "g", ["k"])
    assert groups.rows.select("_range").distinct().count() > 2
    rows = groups.marked_last(groups.running(groups.rows, "total", groups.rows["k"]), "last").collect()
    totals = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.k):
        totals[row.g] += row.k
        assert row.total == totals[row.g] and row.last == (row.k == (2999 if row.g == 0 else 2950))
