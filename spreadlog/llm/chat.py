"""Recovering who speaks in plain-text transcripts, and rendering the turns in one format.

Transcripts mark speakers in many ways, and some turns not at all.  A hidden
Markov model reads a transcript line by line: its states say whose turn a line
belongs to and whether it begins one; it observes the line's speaker marker
and a few features of its form.  The Viterbi algorithm finds the likeliest
states, from which the turns follow.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlog.llm.tables import in_parts

ROLES = ("system", "user", "assistant")
#: A state for each role's first line and for its further lines.
STATES = [(role, first) for role in ROLES for first in (True, False)]
#: Names that transcripts give the speakers.
SPEAKERS = {
    "system": "system instructions instruction context",
    "user": "user human question q customer me prompter",
    "assistant": "assistant ai bot answer a agent model chatbot",
}
_ROLE_OF = {name: role for role, names in SPEAKERS.items() for name in names.split()}
#: A short name before a colon, perhaps in brackets or behind signs: "User:", "### Assistant:", "[AI]:".
_MARKER = re.compile(r"\s*[#>*\[<(|]*\s*([A-Za-z]{1,12})\s*[\])>*|]*\s*:[*\s]*")


def marker(line: str) -> tuple[str, int]:
    """The role that a line's speaker marker names ("" without one), and the marker's length."""
    found = _MARKER.match(line)
    role = _ROLE_OF.get(found[1].lower(), "") if found else ""
    return role, found.end() if role else 0


def observe(lines: list[str]) -> list[tuple[int, ...]]:
    """Features of each line: marker, blank line before, question, length, and whether the transcript marks any line."""
    roles = [marker(line)[0] for line in lines]
    marked = int(any(roles))
    before = [True, *(not line.strip() for line in lines[:-1])]
    return [
        (ROLES.index(r) + 1 if r else 0, int(b), int(line.rstrip().endswith("?")), min(3, len(line) // 60), marked)
        for line, r, b in zip(lines, roles, before)
    ]


#: Number of values of each feature.
_SIZES = (len(ROLES) + 1, 2, 2, 4, 2)


class Model(NamedTuple):
    """Logarithms of the chances to start in a state, to pass to another, and to observe each feature's values."""

    start: np.ndarray
    step: np.ndarray
    emit: tuple[np.ndarray, ...]


#: What ``tally`` counts besides the values of each feature.
_START, _STEP = -2, -1


def tally(examples: Iterable[list[tuple[str, bool, str]]]) -> Counter[tuple[int, int, int]]:
    """How often the states of labelled transcripts start, follow each other, and show each value of each feature.

    A transcript's lines are given as (role, begins a turn, line); keys are
    (feature, ``_START`` or ``_STEP``; state; value or next state).
    """
    counts: Counter[tuple[int, int, int]] = Counter()
    for lines in examples:
        states = [STATES.index((role, first)) for role, first, _ in lines]
        counts.update((_START, state, 0) for state in states[:1])
        counts.update((_STEP, a, b) for a, b in zip(states, states[1:]))
        for state, seen in zip(states, observe([line for _, _, line in lines])):
            counts.update((k, state, value) for k, value in enumerate(seen))
    return counts


def fit(counts: dict[tuple[int, int, int], int]) -> Model:
    """The model that the counts of ``tally`` make likeliest, with a little left for what they lack."""
    n = len(STATES)
    start, step = np.full(n, 0.1), np.full((n, n), 0.1)
    for (i, (role, _)), (j, (after, first)) in product(enumerate(STATES), repeat=2):
        if not first and role != after:
            step[i, j] = 1e-9  # only a first line changes the speaker
    start[[not first for _, first in STATES]] = 1e-9
    emit = [np.full((n, size), 0.1) for size in _SIZES]
    for (part, state, value), count in counts.items():
        if part == _START:
            start[state] += count
        else:
            (step if part == _STEP else emit[part])[state, value] += count
    normal = lambda x: np.log(x / x.sum(axis=-1, keepdims=True))
    return Model(normal(start), normal(step), tuple(map(normal, emit)))


def viterbi(model: Model, seen: list[tuple[int, ...]]) -> list[int]:
    """The likeliest states for the observed lines; of equal ones, the first."""
    if not seen:
        return []
    chances = sum(feature[:, [s[k] for s in seen]] for k, feature in enumerate(model.emit)).T
    best, back = model.start + chances[0], []
    for chance in chances[1:]:
        paths = best[:, None] + model.step
        back.append(paths.argmax(axis=0))
        best = paths.max(axis=0) + chance
    states = [int(best.argmax())]
    for came_from in reversed(back):
        states.append(int(came_from[states[-1]]))
    return states[::-1]


def turns(model: Model, text: str | None) -> list[tuple[str, str]]:
    """(role, text) of each turn of a transcript, without speaker markers and outer white space."""
    lines = (text or "").split("\n")
    while lines and not lines[0].strip():
        lines.pop(0)
    out: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, viterbi(model, observe(lines))):
        role, first = STATES[state]
        if first or not out:
            out.append((role, [line[marker(line)[1] :]]))
        else:
            out[-1][1].append(line)
    return [(role, "\n".join(said).strip()) for role, said in out]


def render(said: list[tuple[str, str]]) -> str:
    """Turns in the format that chat models are trained on."""
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in said)


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[int, int, int]] = Counter()
    for part in in_parts(batches):
        counts += tally([(x["role"], x["first"], x["line"] or "") for x in lines] for lines in part.column(0).to_pylist())
    rows = [(*key, n) for key, n in counts.items()]
    yield pa.RecordBatch.from_pylist([dict(zip(("part", "state", "value", "n"), row)) for row in rows], _TALLY)


_TALLY = pa.schema([("part", pa.int64()), ("state", pa.int64()), ("value", pa.int64()), ("n", pa.int64())])


def learn(labelled: DataFrame) -> Model:
    """A model from all rows of ``labelled`` (lines), an array of structs (role, first, line).

    Rows with a null or unknown role are left out.  Tasks count, so the driver
    gets a few hundred sums however many transcripts there are.
    """
    known = F.forall("lines", lambda x: F.coalesce(x["role"].isin(*ROLES), F.lit(False)) & x["first"].isNotNull())
    counts = labelled.select("lines").filter(known).mapInArrow(_tallies, "part long, state long, value long, n long")
    rows = counts.groupBy("part", "state", "value").agg(F.sum("n").alias("n")).collect()
    return fit({(r["part"], r["state"], r["value"]): r["n"] for r in rows})


def format_transcripts(transcripts: DataFrame, model: Model) -> DataFrame:
    """One row per row of ``transcripts`` (conv_id, text): conv_id, turns and rendered.

    ``turns`` is an array of structs (role, text), ``rendered`` the same in
    one text.  A null or blank transcript has no turns and is rendered empty.
    Every turn gets one of the three roles, also where nobody is named.
    """

    @F.pandas_udf("turns array<struct<role: string, text: string>>, rendered string")
    def run(texts: pd.Series) -> pd.DataFrame:
        found = [turns(model, text) for text in texts]
        return pd.DataFrame({
            "turns": [[{"role": r, "text": t} for r, t in said] for said in found], "rendered": list(map(render, found)),
        })

    return transcripts.select("conv_id", run("text").alias("found")).select("conv_id", "found.*")
