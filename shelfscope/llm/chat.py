"""Chat formatting: who speaks in a transcript, and its turns in one canonical form.

Transcripts mark speakers in many ways, or not at all. A hidden Markov
model reads a transcript line by line: each line is the first or a later
line of a turn by some role, and shows a speaker marker, a length and how
it ends. The Viterbi path gives the most likely roles and turn borders.
The model is learned by counting over labelled transcripts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.common import column

ROLES = ("system", "user", "assistant")
#: Words that name a speaker, by role.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "question", "q", "customer", "prompt"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "model", "agent", "response"),
}
_NAMES = {word: 2 + i for i, role in enumerate(ROLES) for word in SPEAKERS[role]}
_MARKER = re.compile(r"\s*[#*>\[(<|]*\s*([^\W\d_]{1,20})\s*[\])>|*]*\s*:[*]*\s*")
#: How many values each feature of a line has.
FEATURES = (5, 6, 4)


def line_features(line: str) -> tuple[int, int, int]:
    """The marker (none, unknown name, or a role's), the length class, and the last character's kind."""
    found = _MARKER.match(line)
    marker = _NAMES.get(found[1].lower(), 1) if found else 0
    rest = line[found.end() :].strip() if found else line.strip()
    length = 0 if not rest else min(5, 1 + len(rest).bit_length() // 2)
    end = 0 if not rest else 1 if rest[-1] == "?" else 2 if rest[-1] in ".!" else 3
    return marker, length, end


def _states(turns) -> Iterator[tuple[int, str]]:
    """The lines of labelled turns with their states: twice the role's number, plus 1 for later lines."""
    for turn in turns:
        if turn["role"] in ROLES:
            state = 2 * ROLES.index(turn["role"])
            for i, line in enumerate((turn["text"] or "").split("\n")):
                yield state + (i > 0), line


def learn_model(labelled: DataFrame, turns_col: str = "turns") -> dict[str, np.ndarray]:
    """Log probabilities counted over transcripts whose ``turns`` (role, text as written) are known.

    The counts are summed by Spark; only the model's few hundred numbers come
    to the driver. Unseen cases keep a small probability, so no labels at
    all still give a model, one that knows the markers by role.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for turns in batch["turns"]:
                before = -1
                for state, line in _states(turns if turns is not None else ()):
                    seen[0, before, state] += 1
                    for i, value in enumerate(line_features(line)):
                        seen[1 + i, state, value] += 1
                    before = state
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["kind", "a", "b", "n"])

    turns = labelled.select(column(turns_col).alias("turns"))
    sums = turns.mapInPandas(counted, "kind int, a int, b int, n long").groupBy("kind", "a", "b").agg(F.sum("n").alias("n"))
    states = 2 * len(ROLES)
    tables = [np.full((states + 1, states), 0.1)] + [np.full((states, n), 0.1) for n in FEATURES]
    for role in range(len(ROLES)):
        tables[1][2 * role, 2 + role] += 1
    tables[0][0, 1::2] = 1e-9  # a transcript begins with a first line
    for role in range(len(ROLES)):  # later lines follow lines of the same role
        others = [s for s in range(states) if s // 2 != role]
        tables[0][[s + 1 for s in others], 2 * role + 1] = 1e-9
    for r in sums.collect():
        tables[r.kind][r.a + (r.kind == 0), r.b] += r.n
    logs = [np.log(t / t.sum(axis=1, keepdims=True)) for t in tables]
    return {"start": logs[0][0], "move": logs[0][1:], "marker": logs[1], "length": logs[2], "end": logs[3]}


def most_likely_states(lines: list[str], model: dict[str, np.ndarray]) -> list[int]:
    """The Viterbi path over the lines.

    Of equally likely paths, that whose last state comes first in the model
    wins, then the one before it, and so on. Time and memory grow with the
    number of lines: a transcript of a million lines takes some 50 MB.
    """
    shown = [model["marker"][:, m] + model["length"][:, n] + model["end"][:, e] for m, n, e in map(line_features, lines)]
    score, back = model["start"] + shown[0], []
    for seen in shown[1:]:
        paths = score[:, None] + model["move"]
        back.append(paths.argmax(axis=0))
        score = paths.max(axis=0) + seen
    path = [int(score.argmax())]
    for came in reversed(back):
        path.append(int(came[path[-1]]))
    return path[::-1]


def parse_transcript(text: str | None, model: dict[str, np.ndarray]) -> list[tuple[str, str]]:
    """The turns of a transcript: role, and text without the speaker marker."""
    if not text or not text.strip():
        return []
    lines = text.split("\n")
    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, most_likely_states(lines, model), strict=True):
        if state % 2 == 0 or not turns:
            found = _MARKER.match(line)
            known = found and found[1].lower() in _NAMES
            turns.append((ROLES[state // 2], [line[found.end() :] if known else line]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(said)) for role, said in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """The canonical form. What looks like a control token inside a turn is broken up by a space."""
    return "".join(f"<|{role}|>\n{text.replace('<|', '< |')}\n<|end|>\n" for role, text in turns)


def format_transcripts(
    transcripts: DataFrame, model: dict[str, np.ndarray], id_col: str = "conv_id", text_col: str = "transcript"
) -> DataFrame:
    """Per transcript its id, ``turns`` (role and text) and ``chat``, the canonical rendering.

    A null or blank transcript has no turns and an empty ``chat``. Rows are
    parsed one by one, repeated ones too, whatever their id. Other columns
    aren't read. An empty table gives an empty result.
    """

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [parse_transcript(text, model) for text in batch["body"]]
            turns = [[{"role": role, "text": text} for role, text in t] for t in found]
            yield pd.DataFrame({"id": batch["id"], "turns": turns, "chat": list(map(render, found))})

    rows = transcripts.select(column(id_col).cast("long").alias("id"), column(text_col).alias("body"))
    out = rows.mapInPandas(parsed, "id long, turns array<struct<role: string, text: string>>, chat string")
    return out.withColumnRenamed("id", id_col)
