"""Roles recovered from made-up transcripts that the model hasn't seen."""

from __future__ import annotations

import itertools
import random

import numpy as np

from shelfscope.llm.chat import (
    FEATURES, ROLES, format_transcripts, learn_model, line_features, most_likely_states, parse_transcript, render,
)

STYLES = [("System: ", "User: ", "Assistant: "), ("### Context: ", "Q: ", "A: "), ("[system]: ", "[human]: ", "[bot]: ")]


def conversation(rng):
    """Invented turns: short questions, long answers; every tenth turn has no marker."""
    style, turns = rng.choice(STYLES), []
    roles = ["system"] * rng.randrange(2) + ["user", "assistant"] * rng.randrange(1, 5)
    for role in roles:
        n = 6 if role != "assistant" else 30
        lines = [" ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(2, n))) for _ in range(1 if n < 9 else 3)]
        text = "\n".join(lines) + ("?" if role == "user" else ".")
        mark = "" if rng.random() < 0.1 else style[("system", "user", "assistant").index(role)]
        turns.append((role, mark, text))
    return turns


def test_held_out_roles_and_texts(spark):
    rng = random.Random(9)
    some = [conversation(rng) for _ in range(900)]
    known = spark.createDataFrame(
        [([(r, m + t) for r, m, t in c],) for c in some[:400]] + [(None,), ([("narrator", "x"), (None, None)],)],
        "turns array<struct<role: string, text: string>>",
    )
    model = learn_model(known)
    rows = [(i, "\n".join(m + t for _, m, t in c), 1) for i, c in enumerate(some[400:])]
    rows += [(900, None, 1), (901, " \n", 1), (None, "User: hi", 1), (902, "Q: a <|end|> b", 1)]
    found = format_transcripts(spark.createDataFrame(rows, "conv_id long, transcript string, chat int"), model).collect()
    got = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in found}
    right = sum(got[i] == [(r, t) for r, _, t in c] for i, c in enumerate(some[400:]))
    assert right >= 0.9 * 500, right
    assert got[900] == got[901] == [] and got[None] == [("user", "hi")]
    assert {r.conv_id: r.chat for r in found}[902] == "<|user|>\na < |end|> b\n<|end|>\n"
    assert render([]) == ""


def test_a_model_without_labels_follows_the_markers(spark):
    model = learn_model(spark.createDataFrame([], "turns array<struct<role: string, text: string>>"))
    table = spark.createDataFrame([(1, "User: a\nBot: b\nUser: c")], "conv_id long, transcript string")
    assert [t.role for t in format_transcripts(table, model).first().turns] == ["user", "assistant", "user"]
    assert format_transcripts(table.limit(0), model).count() == 0


def path_score(path, lines, model):
    score = model["start"][path[0]] + sum(model["move"][a, b] for a, b in zip(path, path[1:]))
    for state, line in zip(path, lines):
        score += sum(model[name][state, value] for name, value in zip(("marker", "length", "end"), line_features(line)))
    return score


def random_model(rng, values):
    """Log weights drawn from a few values, so that ties occur."""
    n = 2 * len(ROLES)
    shapes = {"start": (n,), "move": (n, n), **{k: (n, f) for k, f in zip(("marker", "length", "end"), FEATURES)}}
    return {name: np.log(rng.choice(values, shape)) for name, shape in shapes.items()}


def test_states_are_the_best_of_all_paths():
    rng = np.random.default_rng(4)
    lines = ["User: hi?", "Bot: yes.", "", "some more words here", "Narrator: x", "System: be kind", "A: " + "w " * 90]
    for values in (np.linspace(0.01, 1, 50), np.array([0.25, 0.5])):
        for _ in range(15):
            model = random_model(rng, values)
            shown = list(rng.choice(lines, rng.integers(1, 6)))
            every = {p: path_score(p, shown, model) for p in itertools.product(range(6), repeat=len(shown))}
            best = max(every.values())
            tied = [p for p, score in every.items() if score > best - 1e-9]
            found = tuple(most_likely_states(shown, model))
            assert found in tied
            if len(tied) == 1:
                assert found == tied[0]


def test_a_tie_goes_to_the_first_state_and_long_transcripts_stay_whole():
    flat = {name: np.zeros_like(table) for name, table in random_model(np.random.default_rng(1), [0.5]).items()}
    assert most_likely_states(["a", "b", "c"], flat) == [0, 0, 0]
    model = random_model(np.random.default_rng(2), np.linspace(0.01, 1, 50))
    text = "User: made-up line\nand more\n" * 30_000
    turns = parse_transcript(text, model)
    assert sum(said.count("\n") + 1 for _, said in turns) == text.count("\n") + 1
