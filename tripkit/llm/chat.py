"""Recover who says what in raw chat transcripts, and render them in one format.

Speakers are marked in many ways ("User:", "### Assistant", "[human]"), and some
turns aren't marked at all. A hidden Markov model takes each line's speaker as
its state and reads the line's marker and shape as signs of it; the Viterbi path
gives the most likely roles for the whole transcript.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word or two at the start of a line, set off by a colon or by brackets, stars or number signs around it.
MARKER = re.compile(r"^\s*(?:(?:[\[<(*#|]+\s*)(\w+(?: \w+)?)\s*[\])>*#|:]*|(\w+(?: \w+)?)\s*:[*]*)(?:\s+|$)")
#: Markers are told apart by hash, in so many classes; class 0 is a line without one.
MARKERS = 512
#: How many values each sign can take, in the order of `line_signs`.
SIGN_SIZES = (MARKERS + 1, 6, 2, 3, 2)


def line_signs(lines: list[str]) -> np.ndarray:
    """Signs of each line: marker, length, question mark at its end, kind of first character, and whether a blank line comes before."""
    signs = np.zeros((len(lines), len(SIGN_SIZES)), dtype=np.int64)
    blank_before = True
    for row, line in zip(signs, lines, strict=True):
        found = MARKER.match(line)
        text = line.strip()
        row[0] = 1 + zlib.crc32((found[1] or found[2]).lower().encode()) % MARKERS if found else 0
        row[1] = np.searchsorted((1, 20, 60, 200, 600), len(text), side="right")
        row[2] = text.endswith("?")
        row[3] = 0 if text[:1].isupper() else 1 if text[:1].isalpha() else 2
        row[4] = blank_before
        blank_before = not text
    return signs


class SpeakerModel(NamedTuple):
    """Logarithms of probabilities. State 2k is the first line of a turn of role k, state 2k + 1 any further line."""

    roles: tuple[str, ...]
    start: np.ndarray
    moves: np.ndarray
    signs: tuple[np.ndarray, ...]
    speaker_markers: np.ndarray

    def states(self, lines: list[str]) -> np.ndarray:
        """The most likely state of each line (Viterbi)."""
        signs = line_signs(lines)
        shown = sum(table[:, signs[:, k]] for k, table in enumerate(self.signs)).T
        best, back = self.start + shown[0], np.zeros(shown.shape, dtype=np.int64)
        for line in range(1, len(lines)):
            ways = best[:, None] + self.moves
            back[line] = ways.argmax(axis=0)
            best = ways.max(axis=0) + shown[line]
        path = np.zeros(len(lines), dtype=np.int64)
        path[-1] = best.argmax()
        for line in range(len(lines) - 1, 0, -1):
            path[line - 1] = back[line, path[line]]
        return path

    def turns(self, text: str) -> list[dict[str, str]]:
        """The transcript's turns, without speaker markers and blank ends."""
        lines = text.split("\n")
        out: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, self.states(lines), strict=True):
            if state % 2 == 0 or not out:
                found = MARKER.match(line)
                if found and self.speaker_markers[1 + zlib.crc32((found[1] or found[2]).lower().encode()) % MARKERS]:
                    line = line[found.end() :]
                out.append((self.roles[state // 2], []))
            out[-1][1].append(line)
        return [{"role": role, "text": "\n".join(parts).strip()} for role, parts in out]


def learn_speakers(labelled: DataFrame, text_column: str = "text", roles_column: str = "line_roles", starts_column: str = "line_starts") -> SpeakerModel:
    """Estimate a model from transcripts whose lines have known speakers.

    `line_roles` names the role of each line of the text, and `line_starts` says
    which lines begin a turn. Only counts reach the driver, at most one for each
    pair of states and each state and sign. Rows with a null or with lists that don't
    fit the text's lines are skipped. Without usable rows there is one role, "user".
    """
    rows = labelled.select(F.col(text_column), F.col(roles_column), F.col(starts_column)).dropna()
    roles = [row[0] for row in rows.select(F.explode(roles_column).alias("role")).where("role is not null").distinct().orderBy("role").collect()] or ["user"]
    size = 2 * len(roles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves = np.zeros((size + 1, size), dtype=np.int64)
        shown = [np.zeros((size, n), dtype=np.int64) for n in SIGN_SIZES]
        for batch in batches:
            for text, names, starts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                lines = text.split("\n")
                if not len(lines) == len(names) == len(starts) or None in names:
                    continue
                states = np.array([2 * roles.index(name) + (not start) for name, start in zip(names, starts, strict=True)])
                np.add.at(moves, (np.append(size, states[:-1]), states), 1)
                for table, values in zip(shown, line_signs(lines).T, strict=True):
                    np.add.at(table, (states, values), 1)
        for kind, table in enumerate([moves, *shown]):
            first, second = np.nonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), kind), pa.int32()), pa.array(first), pa.array(second), pa.array(table[first, second])], names=["kind", "a", "b", "n"])

    tables = [np.full((size + 1, size), 0.1), *(np.full((size, n), 0.1) for n in SIGN_SIZES)]
    for row in rows.mapInArrow(count, "kind int, a bigint, b bigint, n bigint").groupBy("kind", "a", "b").agg(F.sum("n").alias("n")).collect():
        tables[row["kind"]][row["a"], row["b"]] += row["n"]
    markers = tables[1]
    speakers = markers[::2].sum(axis=0) > markers[1::2].sum(axis=0)
    speakers[0] = False
    moves, *shown = (np.log(table / table.sum(axis=1, keepdims=True)) for table in tables)
    return SpeakerModel(tuple(roles), moves[-1], moves[:-1], tuple(shown), speakers)


def chat_turns(text: Column, model: SpeakerModel) -> Column:
    """The turns of a whole transcript, as an array of (role, text).

    A null text has no turns; an empty one has a single empty turn.
    """

    def parse(texts: pa.Array) -> pa.Array:
        turns = [model.turns(value) if value is not None else [] for value in texts.to_pylist()]
        return pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return F.arrow_udf(parse, "array<struct<role:string,text:string>>")(text)


def rendered_chat(turns: Column) -> Column:
    """Turns in one text, each between <|role|> and <|end|>."""
    return F.array_join(F.transform(turns, lambda turn: F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n<|end|>"))), "\n")
