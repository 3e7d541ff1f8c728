"""Conversations brought into the order that chat training expects.

A conversation should be an optional system turn followed by turns of user and assistant in
alternation, ``(s?(ua)+)?``. Each one is written as a signature with a symbol for every turn:
its role and its fault. The signatures of all conversations are read from the end, so that
those which end alike share the nodes of one word graph. For each node and each state of the
grammar, the cheapest way to the end is computed once: its cost, and its first edit with
a link to the rest. An audit is then read off by following the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bundlelytics.session import materialize

BLANKS = " \t\n\x0b\f\r"
#: The states of the grammar, each with the roles that may follow and the state they lead to:
#: the beginning, after a system turn, after a user and after an assistant.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The end of a conversation in each state: its cost and first edit, and where that leads.
END = ((0, "", 0), (4, "I", 2), (2, "I", 3), (0, "", 3))
#: What it costs to change a turn's role, to delete a turn, to insert one and to leave one truncated.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1


def turn_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` with ``place`` (from 0 in each conversation),
    ``fault`` and ``illegal``.

    Turns stand in the order of ``turn`` (null first), ties by role, then text. The fault is
    ``blank`` for a text without a visible character, else ``duplicate`` if an earlier turn has
    the same role and text, else ``truncated`` if the text doesn't end in ``.``, ``!`` or ``?``,
    else null. A turn is illegal if its role can't follow the one before. Nulls in role and text
    count as one space."""
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    initial, seen = F.substring("role", 1, 1), F.rtrim("text", F.lit(BLANKS))
    turns = turns.withColumns({"place": F.row_number().over(order) - 1, "_before": F.lag(initial).over(order)})
    turns = turns.withColumn("_copy", F.row_number().over(same) > 1)
    fault = (F.when(seen == "", "blank").when(F.col("_copy"), "duplicate")
             .when(~F.substring(seen, -1, 1).isin(".", "!", "?"), "truncated"))
    illegal = F.col("_before").isNotNull() & ~F.concat("_before", initial).isin("su", "ua", "au")
    return turns.withColumns({"fault": fault, "illegal": illegal}).drop("_before", "_copy")


def best_edits(symbol: str, rest: tuple) -> tuple:
    """For each state of the grammar the cheapest way from a turn to the end: its cost, its first
    edit and the state after that; among equal costs, the edit that comes first in the
    alphabet. ``rest`` has the same for the turn after it."""
    own, late = [], TRUNCATED * symbol.isupper()
    for state, follows in enumerate(FOLLOWS):
        ways = [(DELETE + rest[state][0], "D", state)]
        if symbol != "x":
            if symbol.lower() in follows:
                after = follows[symbol.lower()]
                ways.append((late + rest[after][0], "K", after))
            ways += [(REROLE + late + rest[after][0], "R", after) for role, after in follows.items() if role != "s"]
        own.append(min(ways))
    for _ in FOLLOWS:  # insertions stay at the same turn
        for state, follows in enumerate(FOLLOWS):
            own[state] = min(own[state], *((INSERT + own[after][0], "I", after) for role, after in follows.items() if role != "s"))
    return tuple(own)


def audits(signatures: DataFrame) -> DataFrame:
    """``signature``, ``cost``, ``audit`` and ``repaired`` for each distinct signature. The audit
    has an initial for every edit: Keep, Rerole, Delete or Insert. ``repaired`` lists the turns
    that result: the ``place`` each comes from, null if inserted, and its new ``role``, null if kept.

    Signatures are sorted by their reversed text. Those that share an ending then follow each
    other, and a task only holds the nodes of the current one."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, nodes = "", [END]  # the reversed signature, and a node for each of its beginnings
        for batch in batches:
            rows = []
            for turned in batch.column(0).to_pylist():
                del nodes[len(commonprefix((path, turned))) + 1:]
                path = turned
                for symbol in turned[len(nodes) - 1:]:
                    nodes.append(best_edits(symbol, nodes[-1]))
                rows.append({"signature": turned[::-1], "cost": nodes[-1][0][0]} | read_audit(nodes))
            yield pa.RecordBatch.from_pylist(rows, kinds)

    kinds = pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string()),
                       ("repaired", pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())])))])
    turned = signatures.select(F.reverse("signature").alias("turned")).distinct()
    return turned.repartitionByRange("turned").sortWithinPartitions("turned").mapInArrow(
        solve, "signature string, cost bigint, audit string, repaired array<struct<place: int, role: string>>")


def read_audit(nodes: list[tuple]) -> dict:
    """The edits of a whole conversation and the turns they leave, from the nodes of its endings."""
    left, state, edits, repaired = len(nodes) - 1, 0, [], []
    while edit := nodes[left][state][1]:
        after = nodes[left][state][2]
        edits.append(edit)
        if edit != "D":
            repaired.append({"place": None if edit == "I" else len(nodes) - 1 - left,
                             "role": None if edit == "K" else "assistant" if after == 3 else "user"})
        left, state = left - (edit != "I"), after
    return {"audit": "".join(edits), "repaired": repaired}


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation in ``turns``, and the repaired turns.

    The report has ``conv_id``, how many numbers are missing between the first and last ``turn``
    (``gaps``), how many turns are ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (see
    :func:`turn_faults`), and the ``cost`` and ``audit`` of the cheapest repair. Blank and repeated
    turns are always deleted, inserted ones have an empty text, and truncated ones may stay.
    Repaired turns have ``conv_id``, ``place``, ``role`` and ``text``. Further columns of ``turns``
    are left out."""
    turns = materialize(turn_faults(turns), "chat-turns")
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    count = lambda condition: F.count_if(condition).cast("bigint")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    found = turns.withColumn("symbol", symbol).groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"), *(count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        count(F.col("illegal")).alias("illegal"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "symbol"))), lambda t: t["symbol"]), "").alias("signature"))
    found = materialize(found, "chat-signatures")
    solved = materialize(found.join(audits(found), "signature").drop("signature"), "chat-audits")

    kept = solved.select("conv_id", F.posexplode("repaired").alias("at", "turn")).select("conv_id", "at", "turn.place", F.col("turn.role").alias("new_role"))
    repaired = kept.join(turns.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", F.col("at").alias("place"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return solved.drop("repaired"), repaired


def repair_digests(turns: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` with a digest of the repaired turns, each
    written as ``role:text`` on a line of its own."""
    report, repaired = repair_conversations(turns)
    lines = F.sort_array(F.collect_list(F.struct("place", F.concat("role", F.lit(":"), "text").alias("line"))))
    texts = repaired.groupBy("conv_id").agg(F.sha2(F.array_join(F.transform(lines, lambda t: t["line"]), "\n"), 256).alias("repaired_sha256"))
    return report.join(texts, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
