"""SentencePiece BPE encoding and decoding, with long documents encoded in parallel.

A row of pieces is the BPE encoding of a text exactly when every two
neighbouring pieces are: merging the characters of both from scratch gives
the same two pieces again. So the encoding is the only path through the
text on which every step is allowed, and a path can be scored like any best
path: an allowed step weighs 0, any other minus infinity.

That makes the search associative. A long document is cut anywhere into
chunks. Each chunk yields, on its own, a transfer matrix: from which states
at its start (a piece ending just before the cut) it reaches which states at
its end. The small matrices of a document are combined in order, which
fixes the state at each cut, and then every chunk finds its own pieces.
With weights of 0 and minus infinity a matrix row is a set of bits.

Pieces never continue past a space, so a word's own pieces are certain. Only
the words around a cut need the search; between them, and for texts of one
chunk, the library's encoder gives the same path faster.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.common import column, stored

SPACE = "▁"
#: The state before a text's first piece.
START = -(1 << 40)
#: Pairs of pieces remembered by one Python worker.
REMEMBERED = 500_000

_UNITS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class PieceModel:
    """The pieces of a SentencePiece BPE model file. Characters without a piece have ids below 0."""

    def __init__(self, model: bytes) -> None:
        self.library = known = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(known.get_piece_size())
        special = [known.is_control(i) or known.is_unknown(i) or known.is_unused(i) for i in every]
        plain = [i for i in every if not special[i] and not known.is_byte(i)]
        self.ids = {known.id_to_piece(i): i for i in plain}
        self.names = {i: name for name, i in self.ids.items()}
        self.scores = {name: known.get_score(i) for name, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        #: Every beginning of a piece: its id, or START if it isn't a piece itself.
        self.heads = {name[:i]: START for name in self.ids for i in range(1, len(name))} | self.ids
        self.bytes = [known.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = [b"" if special[i] else self.names.get(i, "").replace(SPACE, " ").encode() for i in every]
        for b, i in enumerate(self.bytes):
            self.text[i] = bytes([b])
        if any(SPACE in name.lstrip(SPACE) or "\n" in name for name in self.ids):
            raise ValueError("the model has pieces that continue past a space or a line end")
        self.grown: dict[int, tuple | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merges(self, text: str) -> list[tuple[float, str, str]]:
        """BPE from scratch: best score first, then leftmost. After each merge: its score, the first and last part."""
        parts, scores, steps = list(text), self.scores, [(0.0, text[0], text[-1])]
        while len(parts) > 1:
            best, at = max((scores.get(parts[i] + parts[i + 1], -1e99), -i) for i in range(len(parts) - 1))
            if best == -1e99:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
            steps.append((best, parts[0], parts[-1]))
        return steps

    def edges(self, piece: int) -> tuple | None:
        """How the outer parts of a piece grow: ``(part, score)`` from the first and from the last character.

        The score is the lowest that must be merged before the part grows on.
        None for a piece that merging its own characters doesn't give.
        """
        if piece not in self.grown:
            steps = self.merges(self.names[piece])
            sides = []
            for side in (1, 2):
                parts, lowest = [], 0.0
                for i, step in enumerate(steps):
                    lowest = min(lowest, step[0])
                    if i and step[side] != steps[i - 1][side]:
                        parts.append((steps[i - 1][side], lowest))
                        lowest = 0.0
                sides.append([*parts, (steps[-1][side], -1e98)])
            self.grown[piece] = tuple(sides) if steps[-1][1] == self.names[piece] else None
        return self.grown[piece]

    def allowed(self, before: int, piece: int) -> bool:
        """Whether ``piece`` may follow ``before``: merging both afresh never joins parts across their border."""
        if piece < 0:
            return True
        known = self.pairs.get((before, piece))
        if known is None:
            if len(self.pairs) > REMEMBERED:
                self.pairs.clear()
            known = self.pairs[before, piece] = self._apart(before, piece)
        return known

    def _apart(self, before: int, piece: int) -> bool:
        right = self.edges(piece)
        if before not in self.names or right is None:
            return right is not None
        left, right = self.edges(before)[1], right[0]
        i = j = 0
        while True:
            (a, low), (b, high) = left[i], right[j]
            across = self.scores.get(a + b)
            if across is not None and across > low and across >= high:
                return False
            if i == len(left) - 1 and j == len(right) - 1:
                return True
            if low >= high:
                i += 1
            else:
                j += 1

    def ending(self, text: str, end: int, first: int) -> Iterator[tuple[int, int]]:
        """``(begin, piece)`` for the pieces that end at ``end`` and begin at ``first`` or later, longest first."""
        for begin in range(max(first, end - self.longest), end):
            piece = self.ids.get(text[begin:end])
            if piece is not None:
                yield begin, piece
            elif begin == end - 1:
                yield begin, -1 - ord(text[begin])

    def path(self, text: str, begin: int, before: int, end: int) -> list[int]:
        """The pieces from ``begin``, where piece ``before`` ended, to ``end``.

        Each place has one last piece that a path may arrive with, so the
        search, longest pieces first, passes no place twice.
        """
        last: dict[int, tuple[int, int]] = {}
        heads, longest, allowed = self.heads.get, self.longest, self.allowed
        at, came, stack = begin, before, []
        while at != end:
            for stop in range(at + 1, min(end, at + longest) + 1):
                piece = heads(text[at:stop])
                if piece is None:
                    if stop == at + 1:
                        stack.append((stop, at, came, -1 - ord(text[at])))
                    break
                if piece >= 0:
                    stack.append((stop, at, came, piece))
            while True:
                at, start, came, piece = stack.pop()
                if at not in last and allowed(came, piece):
                    last[at], came = (start, piece), piece
                    break
        found = []
        while end > begin:
            end, piece = last[end]
            found.append(piece)
        return found[::-1]

    def plain(self, pieces: list[int]) -> list[int]:
        """Ids as the model numbers them: characters without a piece become byte pieces."""
        if min(pieces, default=0) >= 0:
            return pieces
        return [i for p in pieces for i in ([p] if p >= 0 else (self.bytes[b] for b in chr(-1 - p).encode()))]

    def encode(self, text: str) -> list[int]:
        """Ids of normalised text that begins and ends where words do: there the library's own search is right."""
        # A line end in front keeps the library from adding a space to the text itself.
        return self.library.encode("\n" + text.replace(SPACE, " "))[2:]

    def certain(self, text: str, begin: int, end: int) -> tuple[int, int] | None:
        """The first and the last place within ``begin..end`` where a word must begin, if there are two."""
        first = re.compile(f"(?<=[^{SPACE}]){SPACE}").search(text, begin + 1, end)
        if not first:
            return None
        last = end
        while last > first.start():
            last = text.rfind(SPACE, first.start(), last)
            if text[last - 1] != SPACE:
                return first.start(), last
        return None

    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """All states a path may have at a cut: where its last piece up to there ends, and which one it is."""
        first = max(1, cut - self.longest + 1)
        return [(end, piece) for end in range(first, cut + 1) for _, piece in self.ending(text, end, 0)]

    def transfer(self, text: str, cut: int, end: int) -> dict[tuple[int, int], int]:
        """The transfer matrix of ``text[cut:end]``: for each state at the end a bit set of states at the cut."""
        reach: dict[int, dict[int, int]] = {}
        for i, (at, piece) in enumerate(self.states(text, cut) if cut else [(0, START)]):
            reach.setdefault(at, {})[piece] = 1 << i
        sure = self.certain(text, cut, end - self.longest)
        stops = [(cut, end)] if not sure else [(cut, sure[0]), (sure[1], end)]
        for begin, stop in stops:
            if begin != cut and begin != stops[0][1]:
                # Between two certain places the words are what they are, whatever came before.
                alive = 0
                for bits in reach.get(stops[0][1], {}).values():
                    alive |= bits
                word = _UNITS.findall(text, stops[0][1], begin)[-1]
                reach = {begin: {self.encode(word)[-1]: alive}}
            for at in range(begin + 1, stop + 1):
                here: dict[int, int] = {}
                for start, piece in self.ending(text, at, 0):
                    bits = 0
                    for before, known in reach.get(start, {}).items():
                        if self.allowed(before, piece):
                            bits |= known
                    if bits:
                        here[piece] = bits
                reach[at] = here
        first = end - self.longest
        return {(at, piece): bits for at, here in reach.items() if first < at for piece, bits in here.items()}

    def between(self, text: str, begin: int, before: int, end: int) -> list[int]:
        """Ids from one state of the path to a later end."""
        sure = self.certain(text, begin, end)
        if not sure:
            return self.plain(self.path(text, begin, before, end))
        head = self.plain(self.path(text, begin, before, sure[0]))
        return head + self.encode(text[sure[0] : end])


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """One model for all tasks of a Python worker."""
    return PieceModel(model)


def normalised(text: str) -> str:
    """A space before the text and a visible character for each space."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def encode_pieces(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", chunk: int = 1 << 16
) -> DataFrame:
    """Piece ids of whole texts: rows ``(id, part, ids)``.

    ``model`` holds the bytes of a SentencePiece BPE model with byte fallback
    and no normalisation beyond spaces. A text of up to ``chunk`` characters
    is part 0; a longer one has a part for each chunk, and its ids are those
    of its parts in order. The ids are those of the sentencepiece library. A
    null or empty text has one part without ids. Rows that repeat an id have
    equal texts and come out as often as they went in. A text with a null id
    always stays in one part. An empty table gives an empty result. Other
    columns aren't read.
    """
    rows = docs.select(column(id_col).cast("long").alias("id"), column(text_col).alias("body"))
    long = F.coalesce(F.length("body") > chunk, F.lit(False)) & F.col("id").isNotNull()

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = piece_model(model).library.encode_as_numpy
        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                ids = [encode(text or "").astype(np.int32, copy=False) for text in some["body"].to_pylist()]
                lists = pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate([np.empty(0, np.int32), *ids])
                )
                parts = pa.array(np.zeros(len(ids), np.int32))
                yield pa.RecordBatch.from_arrays([some["id"], parts, lists], ["id", "part", "ids"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edge = 2 * piece_model(model).longest
        for batch in batches:
            for i, body in zip(batch["id"], batch["body"], strict=True):
                text = normalised(body)
                for part, begin in enumerate(range(0, len(text), chunk)):
                    first = max(0, begin - edge)
                    window = text[first : begin + chunk]
                    ends = begin + chunk >= len(text)
                    yield pd.DataFrame({"id": [i], "part": part, "first": first, "at": begin, "ends": ends, "body": window})

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = piece_model(model)
        for batch in batches:
            for row in batch.itertuples():
                cut_at, first = row.at - row.first, row.first
                known = pieces.states(row.body, cut_at) if cut_at else [(0, START)]
                matrix = pieces.transfer(row.body, cut_at, len(row.body))
                yield pd.DataFrame(
                    {
                        "id": [row.id],
                        "part": row.part,
                        "enter": [[(at + first, piece) for at, piece in known]],
                        "leave": [[(at + first, piece) for at, piece in matrix]],
                        "bits": [[bits.to_bytes(64, "little") for bits in matrix.values()]],
                        "stop": first + len(row.body),
                    }
                )

    def combined(group: pd.DataFrame) -> pd.DataFrame:
        """Forward: which states are real. Backward from the end: which of them the path takes."""
        group = group.sort_values("part")
        parts = []
        real = {(0, START)}
        for row in group.itertuples():
            enter = [(int(s["at"]), int(s["piece"])) for s in row.enter]
            leave = [(int(s["at"]), int(s["piece"])) for s in row.leave]
            open_ = sum(1 << i for i, state in enumerate(enter) if state in real)
            bits = {state: int.from_bytes(b, "little") & open_ for state, b in zip(leave, row.bits, strict=True)}
            parts.append((row.part, enter, bits))
            real |= {state for state, b in bits.items() if b}
        stop = int(group["stop"].max())
        state = next(s for s, b in parts[-1][2].items() if b and s[0] == stop)
        out = []
        for part, enter, bits in reversed(parts):
            if state in bits:
                before = enter[bits[state].bit_length() - 1]
            else:  # a piece that began in this chunk's edge ends in a later one
                before = state
            out.append((part, before[0], before[1], state[0]))
            state = before
        return pd.DataFrame(out, columns=["part", "begin", "before", "end"]).assign(id=group["id"].iloc[0])

    def traced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = piece_model(model)
        for batch in batches:
            ids = [
                pieces.between(r.body, r.begin - r.first, r.before, r.end - r.first) if r.end > r.begin else []
                for r in batch.itertuples()
            ]
            yield pd.DataFrame({"id": batch["id"], "part": batch["part"], "ids": ids})

    result = "id long, part int, ids array<int>"
    state = "array<struct<at: long, piece: long>>"
    once = rows.filter(long).dropDuplicates(["id"])
    chunks = once.mapInPandas(cut, "id long, part int, first long, at long, ends boolean, body string")
    chunks = stored(chunks.repartition("id", "part"), "chunks")
    matrices = chunks.mapInPandas(
        scanned, f"id long, part int, enter {state}, leave {state}, bits array<binary>, stop long"
    )
    # One small matrix per chunk: a text of 2 GB, the most a row can hold, has some ten thousand.
    path = matrices.groupBy("id").applyInPandas(combined, "part int, begin long, before long, end long, id long")
    parts = chunks.join(path, ["id", "part"]).mapInPandas(traced, result)
    often = rows.filter(long).groupBy("id").count()
    parts = parts.join(often, "id").withColumn("copy", F.explode(F.expr("sequence(1, count)"))).select("id", "part", "ids")
    return rows.filter(~long).mapInArrow(short, result).unionByName(parts).withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``text`` to rows with ``part`` and ``ids``; a document's text is that of its parts in order.

    Decoding restores every character, but U+2581, which the model can't tell
    from a space, comes back as one. Null ids give an empty text.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = pa.array(piece_model(model).text, pa.binary())
        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                ends = np.cumsum([0, *some["ids"].value_lengths().fill_null(0).to_pylist()], dtype=np.int32)
                found = pa.ListArray.from_arrays(ends, text.take(some["ids"].flatten()))
                whole = zip(some["part"].to_pylist(), pc.binary_join(found, b"").to_pylist(), strict=True)
                out = [body.decode(errors="replace")[0 if part else 1 :] for part, body in whole]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(out, pa.string())], [*some.schema.names, "text"])

    schema = encoded.drop("text").schema.add("text", "string")
    return encoded.drop("text").mapInArrow(decoded, schema)
