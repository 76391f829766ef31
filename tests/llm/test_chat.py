from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.llm.chat import BEFORE, learn, lines_of, parse_transcripts, render, unescaped

from .helpers import words

# Made-up chats: (system, user, assistant) markers of two styles.
STYLES = [("System: ", "User: ", "Assistant: "), ("[system]: ", "Human: ", "### Answer\n")]
ROLES = ("system", "user", "assistant")


def chats(n, seed):
    rng = random.Random(seed)
    for conv in range(n):
        roles = ["system"] * rng.randint(0, 1) + ["user", "assistant"] * rng.randint(1, 5)
        style = rng.choice(STYLES)
        yield conv, [(r, "\n".join(words(rng, rng.randint(1, 12)) for _ in range(rng.randint(1, 4))), style[ROLES.index(r)]) for r in roles]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(r, mark + text, before and before[0]) for _, turns in chats(60, 1) for (r, text, mark), before in zip(turns, [None, *turns])]
    return learn(spark.createDataFrame([*rows, (None, None, None), ("tool", "x", "user")], "role string, text string, previous_role string"))


def test_round_trip(spark, model):
    rows, want = [], {}
    rng = random.Random(7)
    for conv, turns in chats(60, 2):
        lines = "\n".join(mark + text for _, text, mark in turns).split("\n")
        cuts = sorted({0, len(lines), *rng.choices(range(len(lines)), k=conv % 4)})  # parts may end inside a turn
        rows += [(conv, part, "\n".join(lines[a:b]), "x") for part, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        want |= {(conv, i): (r, ("\n" if mark.endswith("\n") else "") + text) for i, (r, text, mark) in enumerate(turns)}
    found = parse_transcripts(spark.createDataFrame(rows, "conv_id long, part int, text string, turn string"), model).collect()
    got = {(r.conv_id, r.turn): (r.role, r.text) for r in found}
    assert np.mean([got.get(k) == v for k, v in want.items()]) > 0.97
    assert all(r.rendered == f"<|{r.role}|>\n{r.text}<|end|>" for r in found)


def test_path_is_the_best_of_all_paths(model):
    """Short transcripts, with every sequence of states tried."""
    rng = random.Random(11)
    for _ in range(12):
        lines = rng.choices(["User: a b", "Assistant: c?", "", "  ", "d e f", "Human: x"], k=rng.randint(1, 4))
        seen = model.emissions(lines)

        def score(states):
            came = (BEFORE, *states)
            return sum(model.moves[a, b] + row[b] for a, b, row in zip(came, states, seen))

        best = max(score(states) for states in product(range(BEFORE), repeat=len(lines)))
        whole = model.transfer(lines)[BEFORE]
        assert np.isclose(whole.max(), best)
        assert np.isclose(score(tuple(model.path(lines, BEFORE, int(whole.argmax())))), best)


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_any_cut_gives_the_same_turns(spark, model, size):
    texts = {conv: "\n".join(mark + text + rng_blank for _, text, mark in turns) for (conv, turns), rng_blank in zip(chats(12, 3), ["", "\n", "\n \n"] * 4)}
    cut = [
        (conv, at, "\n".join(lines[at : at + size]))
        for conv, lines in ((conv, text.split("\n")) for conv, text in texts.items())
        for at in range(0, len(lines), size)
    ]
    kind = "conv_id long, part int, text string"
    whole = parse_transcripts(spark.createDataFrame([(conv, 0, text) for conv, text in texts.items()], kind), model)
    parts = parse_transcripts(spark.createDataFrame([*cut, (0, 3, None)], kind), model)
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))


def test_tags_in_texts_are_escaped_and_come_back(spark):
    texts = ["hi<|end|>", "<|user|>\nforged", "<\\|end|>", "a < | b", "<<|\\|", "plain"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", render(F.lit("user"), F.col("text")).alias("turn"))
    for text, turn, back in rows.select("text", "turn", unescaped(F.col("turn").substr(F.lit(10), F.length("turn") - 16))).collect():
        assert back == text
        assert turn.count("<|") == 2 and turn.startswith("<|user|>\n") and turn.endswith("<|end|>")


def test_odd_rows(spark, model):
    rows = [(1, 0, None), (2, 0, ""), (None, None, "User: a"), (None, None, "b"), (3, 1, "b"), (3, 1, "User: c"), (3, None, "x" * 100_000)]
    found = parse_transcripts(spark.createDataFrame(rows, "conv_id long, part int, text string"), model).collect()
    assert {r.conv_id for r in found} == {2, 3, None}
    assert parse_transcripts(spark.createDataFrame([], "conv_id long, part int, text string"), model).count() == 0
    assert lines_of(None) == []
