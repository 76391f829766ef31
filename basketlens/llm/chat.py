"""Chat transcripts into canonical turns, with a hidden Markov model over their lines.

Raw transcripts mark speakers in many ways ("User:", "### Assistant", "Q:") or not
at all. Each line is either the first of a turn or inside one, and belongs to a
role; these are the hidden states. A line is observed through its speaker marker
and a few features such as its length. Start, transition and emission
probabilities are counted from transcripts whose roles are known, and the Viterbi
path gives every line its role.

A transcript may be too long for one task, so it comes in numbered parts of whole
lines. For each part, one pass finds the best path between every pair of states
before and after it. These small matrices are chained per transcript, which fixes
the states at the parts' borders, and a second pass fills in the parts, each on
its own. The result is the same as one Viterbi run over the whole transcript.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.columns import stored

ROLES = ("system", "user", "assistant")
#: Two states per role, the first line of a turn and a later one, and one before any line.
STATES = [(role, first) for role in ROLES for first in (True, False)]
BEFORE = len(STATES)
MARKER = re.compile(r"^[#*<\[|\s]{0,5}([A-Za-z]{1,20})(?:\s?\d{1,3})?\s?[|*\])]{0,3}[:>]\s*|^#{2,4}\s*([A-Za-z]{1,20})\s*$")
# Distinct markers that a model knows; rarer ones count as unknown.
MARKERS = 200


def marker_of(line: str) -> tuple[str, int]:
    """The speaker marker at the start of a line, in lower case, and where the words begin."""
    found = MARKER.match(line)
    return ((found[1] or found[2]).lower(), found.end()) if found else ("", 0)


def features(line: str, previous: str) -> list[str]:
    size = min(6, int(math.log2(len(line) + 1) / 1.5))
    return [
        f"marker {marker_of(line)[0]}",
        f"size {size}",
        f"question {line.rstrip().endswith('?')}",
        f"after blank {not previous.strip()}",
    ]


def kind(feature: str) -> str:
    return feature.rpartition(" ")[0]


@dataclass
class TranscriptModel:
    """Log probabilities: ``moves`` between states, and a row of ``seen`` per feature."""

    moves: np.ndarray
    seen: dict[str, np.ndarray]

    def emissions(self, lines: list[str], after_blank: bool = False) -> np.ndarray:
        """Log likelihood of each line in each state, and never in the state before any line."""
        out = np.full((len(lines), BEFORE + 1), -np.inf)
        previous = "" if after_blank else "-"
        for at, line in enumerate(lines):
            total = np.zeros(BEFORE)
            for feature in features(line, previous):
                row = self.seen.get(feature)
                total += row if row is not None else self.seen[f"{kind(feature)} ?"]
            out[at, :BEFORE] = total
            previous = line
        return out

    def transfer(self, lines: list[str], after_blank: bool = False) -> np.ndarray:
        """Best log probability from each state before the lines to each state at their end."""
        best = np.where(np.eye(BEFORE + 1, dtype=bool), 0.0, -np.inf)
        for row in self.emissions(lines, after_blank):
            best = (best[:, :, None] + self.moves[None]).max(axis=1) + row
        return best

    def path(self, lines: list[str], start: int, end: int, after_blank: bool = False) -> list[int]:
        """The best states of the lines between two fixed states, ``end`` being that of the last line."""
        best = np.full(BEFORE + 1, -np.inf)
        best[start] = 0.0
        back = []
        for row in self.emissions(lines, after_blank):
            step = best[:, None] + self.moves
            back.append(step.argmax(axis=0))
            best = step.max(axis=0) + row
        states = [end]
        for came in reversed(back[1:]):
            states.append(int(came[states[-1]]))
        return states[::-1] if lines else []


def lines_of(text: str | None) -> list[str]:
    return text.split("\n") if text is not None else []


def _observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of (state, what was seen) over known turns, given as role, text and the turn before."""
    seen: Counter = Counter()
    for batch in batches:
        for role, text, before in zip(*(c.to_pylist() for c in batch.columns)):
            if role not in ROLES:
                continue
            first, inside = STATES.index((role, True)), STATES.index((role, False))
            came = BEFORE if before not in ROLES else STATES.index((before, False))
            previous = "-"  # turns seldom end in a blank line
            for at, line in enumerate(lines_of(text)):
                state = inside if at else first
                seen[state, f"from {came}"] += 1
                seen.update((state, feature) for feature in features(line, previous))
                came, previous = state, line
    keys = list(seen)
    yield pa.RecordBatch.from_arrays(
        [pa.array([s for s, _ in keys], pa.int32()), pa.array([f for _, f in keys], pa.string()), pa.array([seen[k] for k in keys], pa.int64())],
        names=["state", "feature", "times"],
    )


def learn(turns: DataFrame) -> TranscriptModel:
    """Count a model from turns (role, text as written, previous_role); other roles are left out.

    ``previous_role`` is NULL for the first turn. A turn can follow the first or a later
    line of the one before it, so both share their chances of a change.
    """
    counts = turns.select("role", "text", "previous_role").mapInArrow(_observed, "state int, feature string, times long")
    by_feature = counts.groupBy("feature", "state").agg(F.sum("times").alias("times"))
    marker = F.col("feature").startswith("marker ")
    common = by_feature.where(marker).groupBy("feature").agg(F.sum("times").alias("n")).orderBy(F.desc("n"), "feature").limit(MARKERS)
    kept = [*by_feature.where(~marker).collect(), *by_feature.join(common.select("feature"), "feature").collect()]
    table: dict[str, np.ndarray] = {}
    for row in kept:
        table.setdefault(row["feature"], np.zeros(BEFORE))[row["state"]] += row["times"]
    moves = np.full((BEFORE + 1, BEFORE + 1), -np.inf)
    follow = np.full((BEFORE + 1, BEFORE), 0.01)
    for came in range(BEFORE + 1):
        follow[came] += table.pop(f"from {came}", 0)
    for first in range(0, BEFORE, 2):  # a turn of one line can be followed like a longer one
        changes = follow[first + 1, ::2].copy()
        inside, after = follow[first, first + 1], follow[first + 1, first + 1]
        for state in (first, first + 1):
            follow[state, ::2] = changes
        follow[first, first + 1], follow[first + 1, first + 1] = max(inside, 0.01), max(after, 0.01)
    for first in range(0, BEFORE, 2):  # a line inside a turn belongs to the turn's own role
        for state in range(BEFORE + 1):
            if state not in (first, first + 1):
                follow[state, first + 1] = 0
    with np.errstate(divide="ignore"):
        moves[:, :BEFORE] = np.log(follow / follow.sum(axis=1, keepdims=True))
    kinds = {kind(f): np.full(BEFORE, 0.5) for f in table} | {k: np.full(BEFORE, 0.5) for k in ("marker", "size", "question", "after blank")}
    for feature, row in table.items():
        kinds[kind(feature)] = kinds[kind(feature)] + row + 0.5
    seen = {feature: np.log((row + 0.5) / kinds[kind(feature)]) for feature, row in table.items()}
    seen |= {f"{k} ?": np.log(0.5 / total) for k, total in kinds.items()}
    return TranscriptModel(moves, seen)


def _transfers(text: Column, after_blank: Column, shared) -> Column:
    @F.arrow_udf("array<double>")
    def of(texts: pa.Array, blanks: pa.Array) -> pa.Array:
        model, rows = shared.value, zip(texts.to_pylist(), blanks.to_pylist())
        return pa.array([model.transfer(lines_of(t), blank).ravel().tolist() for t, blank in rows], pa.list_(pa.float64()))

    return of(text, after_blank)


def _chain(parts: pa.Table) -> pa.Table:
    """The states before and at the end of each part of one transcript."""
    parts = parts.sort_by("part")
    best = np.full(BEFORE + 1, -np.inf)
    best[BEFORE] = 0.0
    back = []
    for matrix in parts["matrix"].to_pylist():
        step = best[:, None] + np.array(matrix).reshape(BEFORE + 1, BEFORE + 1)
        back.append(step.argmax(axis=0))
        best = step.max(axis=0)
    ends = [int(best.argmax())]
    for came in reversed(back):
        ends.append(int(came[ends[-1]]))
    ends.reverse()
    states = {"state_before": ends[:-1], "state_after": ends[1:]}
    out = parts.drop(["matrix"])
    for name, values in states.items():
        out = out.append_column(name, pa.array(values, pa.int32()))
    return out


TURNS = "array<struct<role:string,starts:boolean,text:string>>"


def _turns(text: Column, before: Column, after: Column, after_blank: Column, shared) -> Column:
    @F.arrow_udf(TURNS)
    def of(*columns: pa.Array) -> pa.Array:
        model, rows = shared.value, []
        for text, start, end, blank in zip(*(column.to_pylist() for column in columns)):
            turns: list[dict] = []
            lines = lines_of(text)
            for line, state in zip(lines, model.path(lines, start, end, blank)):
                role, first = STATES[state]
                if first or not turns:
                    turns.append({"role": role, "starts": first, "text": [line[marker_of(line)[1] :] if first else line]})
                else:
                    turns[-1]["text"].append(line)
            rows.append([t | {"text": "\n".join(t["text"])} for t in turns])
        return pa.array(rows, pa.list_(pa.struct([("role", pa.string()), ("starts", pa.bool_()), ("text", pa.string())])))

    return of(text, before, after, after_blank)


def render(role: Column, text: Column) -> Column:
    """A turn in canonical form: its role in a tag of its own line, the text, and an end tag.

    What looks like the start of a tag in the text gets a backslash, so no text can pose as a
    turn; ``unescaped`` takes it out again.
    """
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), F.lit("<|end|>"))


def unescaped(text: Column) -> Column:
    """The text of a rendered turn as it was."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _borders(parts: DataFrame) -> DataFrame:
    """Per row: its place ``part`` in the transcript, from 1, and whether the line before it is blank.

    Parts are numbered anew by their order, so that repeated and NULL numbers have their place.
    A NULL text has no lines, so the line before is then looked for further up.
    """
    order = Window.partitionBy("conv_id").orderBy("part", "row")
    blank = F.substring_index("text", "\n", -1).rlike(r"(?U)^[\s\x1c-\x1f]*$")
    ends = parts.select("conv_id", "row", "part", blank.alias("blank"))
    above = F.last("blank", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return ends.select("row", F.row_number().over(order).alias("place"), F.coalesce(above, F.lit(False)).alias("after_blank"))


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """One row per recovered turn: conv_id, turn, role, text, rendered.

    ``transcripts`` has conv_id, part and text; parts are whole lines, in order of
    their number, and a transcript in one piece is a single part. Turns are
    numbered from 0. A NULL text has no lines, and a transcript without any has no
    turns. Parts that repeat a number are taken one after the other.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)
    own = stored(
        transcripts.select("conv_id", "part", "text").withColumn("row", F.monotonically_increasing_id()), "transcript-parts"
    )
    own = own.join(_borders(own), "row").withColumn("matrix", _transfers(F.col("text"), F.col("after_blank"), shared))
    own = stored(own, "transcript-matrices")
    kinds = {f.name: f.dataType.simpleString() for f in own.schema}
    small = own.select("conv_id", "row", F.col("place").alias("part"), "matrix")
    borders = small.groupBy("conv_id").applyInArrow(
        _chain, f"conv_id {kinds['conv_id']}, row long, part int, state_before int, state_after int"
    )
    found = (
        own.select("row", "text", "after_blank")
        .join(borders, "row")
        .withColumn("turns", _turns(*map(F.col, ("text", "state_before", "state_after", "after_blank")), shared))
    )
    found = stored(found.select("conv_id", "part", "turns"), "transcript-turns")
    starts = F.size(F.filter("turns", lambda t: t["starts"]))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    numbered = (
        found.select("conv_id", "part", starts.alias("n"))
        .withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .drop("n")
        .withColumnRenamed("conv_id", "conv")
        .withColumnRenamed("part", "place")
    )
    # A turn that goes on in the next part has a piece in both.
    pieces = (
        found.join(numbered, found["conv_id"].eqNullSafe(numbered["conv"]) & (found["part"] == numbered["place"]))
        .select("conv_id", "part", "first", F.posexplode("turns").alias("at", "t"), F.element_at("turns", 1)["starts"].alias("fresh"))
        .withColumn("turn", F.col("first") + F.col("at") - F.when(F.col("fresh"), 0).otherwise(1))
    )
    texts = F.transform(F.array_sort(F.collect_list(F.struct("part", "t.text"))), lambda x: x["text"])
    return (
        pieces.groupBy("conv_id", "turn")
        .agg(F.first("t.role").alias("role"), F.array_join(texts, "\n").alias("text"))
        .withColumn("rendered", render(F.col("role"), F.col("text")))
    )
