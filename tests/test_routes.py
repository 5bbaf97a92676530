"""Step sequences and removal effects against plain counts, and a chain simulated step by step."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from clickpath.plans import routes


def plain_sequences(paths, percent, least):
    found = Counter()
    for path in paths:
        found.update({tuple(path[i] for i in places) for size in range(2, len(path) + 1) for places in combinations(range(len(path)), size)})
    return {s: n for s, n in found.items() if n >= least and 100 * n >= percent * len(paths)}


def walk(moves, without=None, rounds=3000):
    """Chance to finish from each place, by moving the visitors of every place on again and again."""
    onward = defaultdict(Counter)
    for (a, b), n in moves.items():
        onward[a][b] += n
    chances = {}
    for place in onward:
        at, done = {place: 1.0}, 0.0
        for _ in range(rounds):
            following = defaultdict(float)
            for here, mass in at.items():
                if here != without:
                    for b, n in onward[here].items():
                        following[b] += mass * n / onward[here].total()
            done += following.pop("finished", 0.0)
            following.pop("left", None)
            at = following
        chances[place] = done
    return chances


def test_chances_equal_a_simulated_chain():
    moves = {("start", "a"): 3, ("start", "b"): 1, ("a", "b"): 4, ("b", "a"): 2, ("b", "c"): 2, ("a", "left"): 1, ("c", "finished"): 2, ("b", "left"): 1}
    for without in (None, "a", "b", "c"):
        got = routes.finish_chances(moves, without)
        assert got == {k: pytest.approx(v) for k, v in walk(moves, without).items() if k != without}


def test_removal_effect_of_the_scenario(spark, tmp_path):
    """Paths: main-loading, main-pick genres, main-pick artists, main-loading-main, and one that is only close."""
    from tests.scenario import write_scenario

    got = {r.step: (r.step_order, r.sessions, r.finish_chance, r.removal_effect) for r in routes.step_removal_effect(spark, write_scenario(spark, str(tmp_path / "t"))).collect()}
    assert got == {
        "Main": (1, 4, 0.0, 0.0), "Loading": (2, 2, 0.0, 0.0), "Pick Genres": (3, 1, 0.0, 0.0), "Pick Artists": (7, 1, 0.0, 0.0), "Close": (8, 1, 1.0, 1.0),
    }
