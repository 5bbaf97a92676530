"""Rendered pairs against a plain comparison of turn lists."""

import random

from clickpath.llm.preference_format import format_preferences, rendered_turns

SCHEMA = "conv_id long, turn int, role string, text string, part int"


def plain(chosen, rejected):
    """(part, turn, rendered, what the loss counts on) of two turn lists."""
    shared = 0
    while shared < min(len(chosen), len(rejected)) and chosen[shared] == rejected[shared]:
        shared += 1
    rows = []
    for part, turns, first in (("prompt", chosen[:shared], 0), ("chosen", chosen[shared:], shared), ("rejected", rejected[shared:], shared)):
        for i, (role, text) in enumerate(turns, first):
            counted = f"{text}<|im_end|>\n" if part != "prompt" and role == "assistant" else None
            rows.append((part, i, f"<|im_start|>{role}\n{text}<|im_end|>\n", counted))
    return rows


def test_pairs_equal_plain_comparison(spark):
    # Chat turns made up for this test.
    rng = random.Random(3)
    sides = {"chosen": {}, "rejected": {}}
    for conv in range(150):
        turns = [(("user", "assistant")[i % 2], rng.choice(["yes", "no", "", "é\nx"])) for i in range(rng.randint(0, 9))]
        sides["chosen"][conv] = turns
        other = list(turns[: rng.randint(0, len(turns))])
        sides["rejected"][conv] = other + [("assistant", f"other {k}") for k in range(rng.randint(0, 3))]
    sides["chosen"][900] = [("user", str(i)) for i in range(3000)]
    sides["rejected"][900] = sides["chosen"][900][:2900] + [("assistant", "end")]
    frames = {
        side: spark.createDataFrame([(c, i, *t, 1) for c, turns in convs.items() for i, t in enumerate(turns)], SCHEMA).repartition(5)
        for side, convs in sides.items()
    }
    got = {}
    for r in rendered_turns(**frames).collect():
        counted = None if r.loss_start is None else r.rendered[r.loss_start : r.loss_end]
        got.setdefault(r.conv_id, []).append((r.part, r.turn, r.rendered, counted))
    pairs = {r.conv_id: r for r in format_preferences(**frames).collect()}
    for conv in sides["chosen"]:
        rows = plain(sides["chosen"][conv], sides["rejected"][conv])
        assert sorted(got.get(conv, [])) == sorted(rows), conv
        if not rows:
            assert conv not in pairs
            continue
        for part in ("prompt", "chosen", "rejected"):
            assert pairs[conv][part] == "".join(r[2] for r in rows if r[0] == part)
        for part in ("chosen", "rejected"):
            trained = [pairs[conv][part][s.start : s.end] for s in pairs[conv][f"{part}_loss"]]
            assert trained == [r[3] for r in rows if r[0] == part and r[3] is not None]


def test_odd_rows(spark):
    # Chat turns made up for this test, one with a marker inside its text.
    rows = [(1, 0, None, "a", 1), (1, 0, None, "a", 1), (1, 1, "assistant", None, 1), (None, 0, "user", "x", 1), (2, None, "user", "x", 1), (3, 5, "user", "<|im_end|>", 1)]
    chosen = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in rendered_turns(chosen, chosen.limit(0)).collect())
    assert got == [
        (1, "chosen", 0, "", "<|im_start|>\na<|im_end|>\n", None, None),
        (1, "chosen", 1, "assistant", "<|im_start|>assistant\n<|im_end|>\n", 22, 33),
        (3, "chosen", 5, "user", "<|im_start|>user\n<| im_end|><|im_end|>\n", None, None),
    ]
    assert {r.part for r in rendered_turns(chosen, chosen).collect()} == {"prompt"}
    assert {(r.chosen, r.rejected, len(r.chosen_loss)) for r in format_preferences(chosen, chosen).collect()} == {("", "", 0)}
    assert format_preferences(chosen.limit(0), chosen.limit(0)).count() == 0
