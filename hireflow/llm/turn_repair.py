"""Conversations with broken turns, repaired by the cheapest edits.

A repaired conversation may open with a system turn; after that, user and assistant turns alternate,
and the assistant has the last word.  What a repair costs depends on nothing but the roles and faults
of the turns still ahead and on the last role written.  So each conversation is reduced to one letter
a turn, and these signatures are joined into an automaton from their ends: signatures that end alike
share its nodes, whatever conversations they come from.  Every node is solved once for each of the
four grammar states, and a repair is read off along the path of its signature.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.llm.storage import scratch

# Grammar states are the initial of the last role written, "" at the start; each allows these next.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
WRITTEN = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

BLANK = r"^[\x20\x09-\x0D]*\z"
COMPLETE = r"[.!?][\x20\x09-\x0D]*\z"
PLAN = "signature string, cost long, audit string, steps array<struct<turn: int, role: string>>"

Node = dict[str, tuple[int, str]]


def _next_written(state: str) -> str:
    """The one role out of user and assistant that may follow."""
    return FOLLOWS[state][-1]


def _with_inserts(node: Node) -> Node:
    """``node`` where adding a turn first may be cheaper.  Two added turns in a row reach every state."""
    for _ in range(2):
        node = {s: min(best, (node[_next_written(s)][0] + INSERT, "I")) for s, best in node.items()}
    return node


def _end() -> Node:
    return _with_inserts({s: (0 if s in ENDS else 1 << 40, "") for s in FOLLOWS})


def _before(letter: str, after: Node) -> Node:
    """The node for a turn in front of ``after``: per state the least cost and its first edit.

    From one state, different edits have different letters and each leads to one state only.  So among
    edits of equal cost the least letter also begins the least audit.
    """
    node = {}
    for state in FOLLOWS:
        choices = [(after[state][0] + DELETE, "D")]
        if letter != "x":
            extra = TRUNCATED if letter.isupper() else 0
            choices.append((after[_next_written(state)][0] + REROLE + extra, "R"))
            if letter.lower() in FOLLOWS[state]:
                choices.append((after[letter.lower()][0] + extra, "K"))
        node[state] = min(choices)
    return _with_inserts(node)


def _read_off(signature: str, path: list[Node]) -> dict:
    """The cheapest repair along ``path``, whose last node stands for the whole signature."""
    state, turn, audit, steps = "", 0, [], []
    while edit := path[len(signature) - turn][state][1]:
        audit.append(edit)
        if edit == "K":
            state = signature[turn].lower()
            steps.append({"turn": turn, "role": None})
        elif edit != "D":
            state = _next_written(state)
            steps.append({"turn": turn if edit == "R" else None, "role": WRITTEN[state]})
        turn += edit != "I"
    return {"signature": signature, "cost": path[-1][""][0], "audit": "".join(audit), "steps": steps}


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs for signatures that come in the order of their ends.

    Neighbours in this order share the longest ends, so the nodes of the last signature are all that
    is kept, and each node is still solved only once.
    """
    steps = pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string())]))
    schema = pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string()), ("steps", steps)])
    path, last = [_end()], ""
    for batch in batches:
        plans = []
        for signature in batch.column("signature").to_pylist():
            ending = signature[::-1]
            shared = next((k for k, (a, b) in enumerate(zip(ending, last)) if a != b), min(len(ending), len(last)))
            del path[shared + 1 :]
            for letter in ending[shared:]:
                path.append(_before(letter, path[-1]))
            last = ending
            plans.append(_read_off(signature, path))
        yield pa.RecordBatch.from_pylist(plans, schema)


def repair_plans(signatures: DataFrame) -> DataFrame:
    """The cheapest repair of every distinct ``signature``: cost, audit, and the turns that result.

    A step names the turn it keeps, from 0 (NULL: a new one), and the role it is given (NULL: its own).
    """
    ordered = signatures.select("signature").distinct().withColumn("ending", F.reverse("signature"))
    return ordered.repartitionByRange("ending").sortWithinPartitions("ending").select("signature").mapInArrow(_solve, PLAN)


def _initial(turn: Column) -> Column:
    return F.substring(turn["role"], 1, 1)


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text), with its cheapest repair.

    A turn is blank (no visible character), else duplicate (role and text occurred before in the
    conversation), else truncated (its last visible character is not . ! or ?).  Blank and duplicate
    turns must be deleted.  Deleting costs 2, a new role 1, a new empty turn 5, a truncated turn that
    stays 5.  Of equally cheap repairs the one with the least audit is taken.

    Returns conv_id; the numbers of gaps in the turn numbers, of blank, duplicate and truncated turns
    and of illegal role changes before the repair; cost; audit (one letter an edit: K keep, R new role,
    D delete, I insert); repaired (the turns that result, with role and text).

    Turns are ordered by number, those without one first, then by role and text.  A NULL role or text is
    empty.  Turns without conv_id form one conversation.  ``conversations`` (conv_id) may name more
    conversations; those without turns have nothing to repair.  A conversation must fit in one task.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "role"))
    rows = turns.select("conv_id", "turn", role, text, F.lit(True).alias("there"))
    if conversations is not None:
        nothing = (F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "text"))
        rows = rows.union(conversations.select("conv_id").distinct().select("conv_id", *nothing, F.lit(False)))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    rows = rows.repartition("conv_id").withColumn("again", earlier)
    fault = F.when(F.col("text").rlike(BLANK), "blank").when(F.col("again"), "duplicate").when(~F.col("text").rlike(COMPLETE), "truncated")
    turn = F.struct("turn", "role", "text", "again", F.coalesce(fault, F.lit("")).alias("fault"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.when(F.col("there"), turn))).alias("turns"))

    def letter(t: Column) -> Column:
        known = F.when(_initial(t).isin("s", "u", "a"), _initial(t)).otherwise("o")
        return F.when(t["fault"].isin("blank", "duplicate"), "x").when(t["fault"] == "truncated", F.upper(known)).otherwise(known)

    def illegal(t: Column, i: Column) -> Column:
        legal = [a + b for a, following in FOLLOWS.items() if a for b in following]
        return (i > 0) & ~F.concat(_initial(F.get("turns", i - 1)), _initial(t)).isin(*legal)

    def repaired(step: Column) -> Column:
        old = F.get("turns", step["turn"])
        return F.struct(F.coalesce(step["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    with scratch(turns.sparkSession) as keep:
        chats = keep(chats.withColumn("signature", F.array_join(F.transform("turns", letter), "")), "conversations")
        plans = keep(repair_plans(chats), "repairs")
    numbers = F.array_distinct(F.filter("turns.turn", lambda n: n.isNotNull()))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    faults = [(F.size("turns") - F.size(F.array_remove("turns.fault", f))).cast("long").alias(f) for f in ("blank", "duplicate", "truncated")]
    return chats.join(plans, "signature").select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *faults,
        F.size(F.filter("turns", illegal)).cast("long").alias("illegal"), "cost", "audit", F.transform("steps", repaired).alias("repaired"),
    )


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``repaired_conversations`` with a SHA-256 of the ``role:text`` lines in place of the turns."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repaired_conversations(turns, conversations).withColumn("repaired_sha256", F.sha2(lines, 256)).drop("repaired")
