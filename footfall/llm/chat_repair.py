"""Turn raw chats into legal training conversations at the lowest cost of repair, and render them.

A legal conversation is an optional system turn, then user and assistant turns in alternation, the last one by the
assistant. A turn may be kept, given another role, merged into the turn before, or follow an empty turn put in for a
missing speaker; each has a cost. Dynamic programming over the role of the last turn finds the cheapest repair.

The costs of a stretch of turns form a small matrix from the role before it to the role at its end, and matrices of
following stretches can be combined. So a conversation of any length is cut into stretches that many tasks repair; only
the matrices of one conversation ever meet.

Turns are ordered by turn number, then role, then text; nulls come first. A null text is empty. A role that is null or
unknown may become any role at a low cost. Repeated rows are turns of their own.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import scratch_path

ROLES = ("system", "user", "assistant")
#: What a repair costs. Naming an unknown role is nearly free.
RELABEL, NAME_UNKNOWN, MERGE, INSERT = 2.0, 0.25, 1.0, 2.5
#: Role at the end of what is written so far (0: nothing, then ``ROLES`` from 1) and the roles that may follow.
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
#: Turns and characters in a stretch, at most (one longer turn is a stretch of its own).
STRETCH_TURNS, STRETCH_CHARS = 1000, 1 << 22

OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"


@functools.cache
def moves(role: str | None) -> dict[tuple[int, int], tuple[float, str, int]]:
    """For a turn of this role, the cheapest way from each state to each state: cost, action, inserted role (or 0)."""
    named = ROLES.index(role) + 1 if role in ROLES else 0
    out: dict[tuple[int, int], tuple[float, str, int]] = {}

    def offer(a: int, b: int, cost: float, action: str, inserted: int = 0) -> None:
        cost += 0 if b == named else RELABEL if named else NAME_UNKNOWN
        if (a, b) not in out or cost < out[a, b][0]:
            out[a, b] = cost, action, inserted

    for a, following in FOLLOWS.items():
        for b in following:
            offer(a, b, 0, "append")
        if a:
            offer(a, a, MERGE, "merge")
        for missing in following:
            for b in FOLLOWS[missing]:
                offer(a, b, INSERT, "append", missing)
    return out


@functools.cache
def matrix(role: str | None) -> np.ndarray:
    out = np.full((4, 4), np.inf)
    for (a, b), (cost, _, _) in moves(role).items():
        out[a, b] = cost
    return out


#: Cost of ending after each state, and the roles of the empty turns that then close the conversation.
ENDINGS = {0: (0.0, ()), 1: (2 * INSERT, (2, 3)), 2: (INSERT, (3,)), 3: (0.0, ())}
_END = np.array([ENDINGS[s][0] for s in range(4)])


def _known(role: str | None) -> str | None:
    role = (role or "").strip().lower()
    return role if role in ROLES else None


def combine(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Costs of two stretches, one after the other."""
    return (first[:, :, None] + then[None]).min(axis=1)


def repair(roles: list[str | None], start: int = 0, end: int | None = None) -> list[tuple[int, str, int, float]]:
    """State after each turn, action, inserted role and cost, from state ``start`` to ``end`` (None: the best end)."""
    cost, back = np.where(np.arange(4) == start, 0.0, np.inf), []
    for role in roles:
        total = cost[:, None] + matrix(role)
        back.append(total.argmin(axis=0))
        cost = total.min(axis=0)
    state, out = int((cost + _END).argmin()) if end is None else end, []
    for role, before in zip(reversed(roles), reversed(back)):
        price, action, inserted = moves(role)[int(before[state]), state]
        out.append((state, action, inserted, price))
        state = int(before[state])
    return out[::-1]


def _plain(text: str | None) -> str:
    """The text with the marks of the chat format broken, so that it cannot open or close a turn."""
    return (text or "").replace("<|im_", "< |im_")


def render(texts: list[str | None], steps: list[tuple[int, str, int, float]], start: int, last: bool) -> list[str]:
    """What each turn adds to the conversation; joined in order they give the whole of it."""
    empty = lambda roles: "".join(OPEN.format(ROLES[r - 1]) + CLOSE for r in roles)
    pieces, open_turn = [], start > 0
    for text, (state, action, inserted, _) in zip(texts, steps):
        if action == "merge":
            pieces.append("\n\n" + _plain(text))
            continue
        pieces.append((CLOSE if open_turn else "") + empty([inserted] if inserted else []) + OPEN.format(ROLES[state - 1]) + _plain(text))
        open_turn = True
    if last and pieces:
        pieces[-1] += "" if pieces[-1].endswith("\n") else "\n"
        pieces[-1] += CLOSE + empty(ENDINGS[steps[-1][0]][1])
    return pieces


def repair_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per input turn: conversation, turn, ``role`` as it was and ``new_role``, ``action`` (append or merge),
    ``inserted`` (role of an empty turn put in before it, or null), ``cost`` and ``rendered``, its piece of the
    conversation. ``place`` orders the pieces of a conversation."""
    spark = turns.sparkSession
    conv_type = turns.schema[conv_col].dataType.simpleString()
    keys = ["conv", "turn", "role", "text"]
    ordered = turns.select(F.col(conv_col), F.col(turn_col).cast("long"), F.col(role_col).cast("string"), F.col(text_col)).toDF(*keys)
    ordered = ordered.repartitionByRange(*keys[:3], F.xxhash64("text")).sortWithinPartitions(*keys)
    schema = f"place long, conv {conv_type}, turns array<long>, roles array<string>, texts array<string>, costs array<double>"

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, conv, rows, chars = TaskContext.get().partitionId() << 32, None, [], 0

        def close() -> pa.RecordBatch:
            costs = functools.reduce(combine, [matrix(_known(r[1])) for r in rows])
            values = [place], [conv], *([[r[k] for r in rows]] for k in range(3)), [costs.ravel().tolist()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], ["place", "conv", "turns", "roles", "texts", "costs"])

        for batch in batches:
            types = pa.int64(), batch.schema[0].type, pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.float64())
            for c, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and (c != conv or len(rows) == STRETCH_TURNS or chars > STRETCH_CHARS):
                    yield close()
                    place, rows, chars = place + 1, [], 0
                conv = c
                rows.append(row)
                chars += len(row[2] or "")
        if rows:
            yield close()

    path = scratch_path(spark, "chat-stretches")
    ordered.mapInArrow(stretches, schema).write.parquet(path)
    stored = spark.read.schema(schema).parquet(path)

    def ends(group: pd.DataFrame) -> pd.DataFrame:
        """The states at which the cheapest repair passes from each stretch to the next."""
        group = group.sort_values("place")
        cost, back = np.array([0.0, np.inf, np.inf, np.inf]), []
        for costs in group["costs"]:
            total = cost[:, None] + np.reshape(costs, (4, 4))
            back.append(total.argmin(axis=0))
            cost = total.min(axis=0)
        states = [int((cost + _END).argmin())]
        for before in reversed(back):
            states.append(int(before[states[-1]]))
        states.reverse()
        return pd.DataFrame({"place": group["place"], "start": states[:-1], "end": states[1:], "last": group["place"] == group["place"].max()})

    in_parts = stored.select("conv", "place").groupBy("conv").agg(F.count("*").alias("n")).where("n > 1").select(F.col("conv").alias("long_conv"))
    long_ones = stored.select("place", "conv", "costs").join(in_parts, F.col("conv").eqNullSafe(F.col("long_conv")), "left_semi")
    states = long_ones.groupBy("conv").applyInPandas(ends, "place long, start int, end int, last boolean")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                steps = repair([_known(r) for r in row["roles"]], row["start"] or 0, row["end"])
                n = len(steps)
                columns = [
                    pa.repeat(batch.column(batch.schema.get_field_index("conv"))[i], n), pa.array(row["turns"], pa.int64()), pa.array(row["place"] * 1024 + np.arange(n)),
                    pa.array(row["roles"], pa.string()), pa.array([ROLES[s - 1] for s, _, _, _ in steps]), pa.array([a for _, a, _, _ in steps]),
                    pa.array([ROLES[x - 1] if x else None for _, _, x, _ in steps], pa.string()), pa.array([c for _, _, _, c in steps], pa.float64()),
                    pa.array(render(row["texts"], steps, row["start"] or 0, row["last"] is not False), pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [conv_col, turn_col, "place", "role", "new_role", "action", "inserted", "cost", "rendered"])

    result = f"`{conv_col}` {conv_type}, `{turn_col}` long, place long, role string, new_role string, action string, inserted string, cost double, rendered string"
    return stored.drop("costs").join(states, "place", "left").mapInArrow(write, result)
