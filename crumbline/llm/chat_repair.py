"""Find the cheapest edits that give damaged conversations a valid order of roles again.

A valid conversation is empty, or an optional system message and then user and assistant messages in
turn, a reply at the end. What a conversation costs from a message on depends on what may come next:
a vector with a cost for each state of that order. Less their lowest cost, only few different vectors
exist. So tables are computed once that say for each of them, and for every block of BLOCK messages,
which vector the block leads back to and at what cost.

Conversations are read backwards, a block by one lookup. Only then are blocks expanded, from the vector
behind them, to name the edits from the first message on. Long conversations are cut in pieces: each
is read for all vectors it may meet and traced for all states it may start in, so that no task needs
more of a conversation than one piece and a few numbers about the others.
"""

from __future__ import annotations

from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crumbline.llm.tables import WORD, saved

RE_ROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
BLOCK = 4
# Messages of a piece, as a power of two.
PIECE_BITS = 12

# States: nothing said yet, after a system message, after a user's, after a reply.
_AFTER = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
_NEXT_ROLE = "uuau"
_END = (0, 2 * INSERT, INSERT, 0)

# A message is a role (s, u, a or another) and whether its text is cut off; DROPPED must go, NOTHING
# fills up a block.
_DROPPED, _NOTHING = 8, 9
_SYMBOLS = 10


def _options(symbol: int, state: int) -> list[tuple[str, str, int, int]]:
    """Edits of a message in a state: letter, role, cost and next state."""
    if symbol == _NOTHING:
        return [("", "", 0, state)]
    found = [("D", "", DELETE, state)]
    if symbol != _DROPPED:
        role, cut_off = "sua?"[symbol // 2], CUT_OFF * (symbol % 2)
        if role in _AFTER and _AFTER[role][state] is not None:
            found.append(("K", role, cut_off, _AFTER[role][state]))
        new = _NEXT_ROLE[state]
        found.append(("R", new, RE_ROLE + cut_off, _AFTER[new][state]))
    return found


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a message, given those after it. New messages may stand before it."""
    costs = [min(cost + after[then] for _, _, cost, then in _options(symbol, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(c, INSERT + costs[_AFTER[_NEXT_ROLE[q]][q]]) for q, c in enumerate(costs)]
    return tuple(costs)


@cache
def _tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All vectors, the end's first; for each and each block, the vector before it and the cost added."""
    vectors, single = [_END], {}
    for k, after in enumerate(vectors):  # Grows while it is read.
        for symbol in range(_SYMBOLS):
            costs = _before(symbol, after)
            low = min(costs)
            normal = tuple(c - low for c in costs)
            if normal not in vectors:
                vectors.append(normal)
            single[k, symbol] = vectors.index(normal), low
    step = np.array([[single[k, s] for s in range(_SYMBOLS)] for k in range(len(vectors))])
    blocks = np.array(list(product(range(_SYMBOLS), repeat=BLOCK)))
    to = np.repeat(np.arange(len(vectors))[:, None], len(blocks), axis=1)
    cost = np.zeros_like(to)
    for symbols in blocks.T[::-1]:
        cost += step[to, symbols, 1]
        to = step[to, symbols, 0]
    return vectors, to, cost


def _blocks(codes: str) -> np.ndarray:
    """Numbers of the blocks of a piece; the first one may begin with nothing."""
    padded = codes.rjust(-(-len(codes) // BLOCK) * BLOCK, str(_NOTHING))
    symbols = np.frombuffer(padded.encode(), np.uint8).reshape(-1, BLOCK).astype(np.int64) - ord("0")
    return symbols @ _SYMBOLS ** np.arange(BLOCK)[::-1]


def _read_back(codes: pa.Array) -> pa.Array:
    """For each vector that may stand behind a piece, the one before it and the cost of the piece."""
    vectors, to, cost = _tables()
    out = []
    for piece in codes.to_pylist():
        at, total = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for block in _blocks(piece)[::-1]:
            total += cost[at, block]
            at = to[at, block]
        out.append({"to": at.tolist(), "cost": total.tolist()})
    return pa.array(out, pa.struct([("to", pa.list_(pa.int32())), ("cost", pa.list_(pa.int64()))]))


def _trace(codes: str, behind: int, state: int, last: bool) -> tuple[list[dict], int]:
    """The edits of a piece that starts in ``state``, the least in order of letters among the cheapest,
    and the state after it."""
    vectors, to, _ = _tables()
    blocks = _blocks(codes)
    # The vector behind each block, then those within it while it is traced.
    after = [behind]
    for block in blocks[:0:-1]:
        after.append(int(to[after[-1], block]))
    edits, row, pad = [], 0, len(blocks) * BLOCK - len(codes)

    def insert(state: int) -> int:
        edits.append({"edit": "I", "role": _NEXT_ROLE[state], "row": None})
        return _AFTER[_NEXT_ROLE[state]][state]

    for k, right in enumerate(reversed(after)):
        symbols = [int(c) for c in codes[max(0, k * BLOCK - pad) : (k + 1) * BLOCK - pad]]
        costs = [vectors[right]]
        for symbol in reversed(symbols):
            costs.append(_before(symbol, costs[-1]))
        for symbol in symbols:
            here, then = costs.pop(), costs[-1]
            while True:
                ways = [(letter, role, to) for letter, role, cost, to in _options(symbol, state) if cost + then[to] == here[state]]
                if here[state] == INSERT + here[_AFTER[_NEXT_ROLE[state]][state]] and not any(w[0] == "D" for w in ways):
                    state = insert(state)
                    continue
                letter, role, state = min(ways)
                edits.append({"edit": letter, "role": role, "row": row})
                break
            row += 1
    while last and _END[state]:
        state = insert(state)
    return edits, state


def _traces(codes: pa.Array, behind: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    """The edits of a piece for each state that it may start in."""
    out = []
    for piece, vector, begins, ends in zip(*(a.to_pylist() for a in (codes, behind, first, last))):
        found = [_trace(piece, vector, state, ends) for state in range(1 if begins else 4)]
        out.append([{"edits": edits, "then": state} for edits, state in found])
    edit = pa.struct([("edit", pa.string()), ("role", pa.string()), ("row", pa.int32())])
    return pa.array(out, pa.list_(pa.struct([("edits", pa.list_(edit)), ("then", pa.int32())])))


def _faulty(messages: DataFrame) -> DataFrame:
    """Messages in order, with their ``place`` and first ``fault``."""
    said = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "mark"]
    # Ranges are cut by a sample: the places are fixed once the table is written.
    ranged = said.withColumn("mark", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = saved(ranged.withColumn("place", F.monotonically_increasing_id()), "chat-messages")
    said_first = placed.groupBy("conv_id", "role", F.md5("text")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    last = F.regexp_extract("text", r"(?s)([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(~F.col("text").rlike(WORD), "blank").when(F.col("new").isNull(), "duplicate").when(~last.isin(*".!?"), "truncated")
    return placed.join(said_first, "place", "left").select("conv_id", "turn", "role", "text", "place", fault.alias("fault"))


def _illegal(initials: Column) -> Column:
    """Neighbours in a list of initials that no valid conversation has."""
    pairs = F.zip_with(initials, F.slice(initials, F.lit(2), F.size(initials)), lambda a, b: F.concat(a, b))
    return F.size(F.filter(pairs, lambda p: p.isNotNull() & ~p.isin("su", "ua", "au"))).cast("long")


def repair(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation of ``messages (conv_id, turn, role, text)``, and its repaired
    messages.

    The first table has ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``: missing
    turns, messages by their first fault, neighbouring roles that can't follow each other, the cost of
    the edits and their letters. Keeping a message (K) is free, a new role (R) costs 1, deleting (D) 2,
    an empty new message (I) 5, and leaving a text cut off 5. Blank and repeated messages must go. Among
    the cheapest edits, those come first whose letters do.

    The second has ``conv_id, position, edit, role, text`` for every message that stays or is new.

    Messages of one turn stand in order of role, those without a turn first. Null roles and texts are
    empty; a null ``conv_id`` is a conversation too. Other columns are ignored.
    """
    read_back = F.arrow_udf(_read_back, "struct<to: array<int>, cost: array<bigint>>")
    traces = F.arrow_udf(_traces, "array<struct<edits: array<struct<edit: string, role: string, row: int>>, then: int>>")
    rows = saved(_faulty(messages), "chat-faults")
    initial = F.substr("role", F.lit(1), F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 2).when(initial == "a", 4).otherwise(6)
    code = F.when(F.col("fault").isin("blank", "duplicate"), _DROPPED).otherwise(role + F.when(F.col("fault") == "truncated", 1).otherwise(0))
    entry = F.sort_array(F.collect_list(F.struct("place", code.alias("code"), initial.alias("initial"))))
    pieces = rows.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(entry.alias("said"))
    pieces = pieces.select("conv_id", F.col("said")[0]["place"].alias("start"), F.array_join("said.code", "").alias("codes"), F.col("said.initial").alias("initials"))
    pieces = saved(pieces.withColumn("back", read_back(F.col("codes"))), "chat-pieces")

    # From the last piece to the first: which vector stands behind each, and what all of them cost.
    ends = F.struct("start", "back", F.get("initials", F.lit(0)).alias("first"), F.element_at("initials", -1).alias("last"), _illegal(F.col("initials")).alias("illegal"))
    chats = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(ends)).alias("pieces"))
    start = F.struct(F.array(F.lit(0)).alias("behind"), F.lit(0).cast("long").alias("cost"))

    def back(seen: Column, piece: Column) -> Column:
        at = seen["behind"][0]
        return F.struct(F.concat(F.array(piece["back"]["to"][at]), seen["behind"]).alias("behind"), (seen["cost"] + piece["back"]["cost"][at]).alias("cost"))

    chats = chats.withColumn("read", F.aggregate(F.reverse("pieces"), start, back))
    # What is left of the first vector is the cost of starting there.
    vectors = _tables()[0]
    first_cost = F.get(F.array(*[F.lit(v[0]) for v in vectors]), F.col("read.behind")[0])
    borders = F.zip_with("pieces", F.slice("pieces", F.lit(2), F.size("pieces")), lambda a, b: F.array(a["last"], b["first"]))
    edge = F.aggregate(F.transform(borders, _illegal), F.lit(0).cast("long"), lambda n, k: n + F.coalesce(k, F.lit(0)).cast("long"))
    within = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["illegal"])
    chats = saved(chats.select("conv_id", F.col("pieces.start").alias("starts"), F.col("read.behind").alias("behind"),
                               (F.col("read.cost") + first_cost).alias("cost"), (within + edge).alias("illegal")), "chat-costs")

    around = chats.select(F.size("starts").alias("n"), "behind", F.posexplode("starts").alias("k", "start"))
    traced = pieces.join(around, "start").withColumn("ways", traces(F.col("codes"), F.col("behind")[F.col("k") + 1], F.col("k") == 0, F.col("k") + 1 == F.col("n")))
    traced = saved(traced.select("conv_id", "start", "ways"), "chat-traces")

    # From the first piece to the last: the state that each starts in.
    states = traced.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", F.col("ways.then").alias("then")))).alias("pieces"))
    entered = F.aggregate("pieces", F.array(F.lit(0)), lambda seen, p: F.concat(seen, F.array(p["then"][F.element_at(seen, -1)])))
    entered = states.select(F.explode(F.arrays_zip(F.col("pieces.start").alias("start"), F.slice(entered, F.lit(1), F.size("pieces")).alias("state"))).alias("p"))
    chosen = traced.join(entered.select("p.start", "p.state"), "start").select("conv_id", "start", F.col("ways")[F.col("state")]["edits"].alias("edits"))
    chosen = saved(chosen, "chat-edits")

    letters = chosen.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", F.array_join("edits.edit", "").alias("audit")))).alias("a"))
    letters = letters.select("conv_id", F.array_join("a.audit", "").alias("audit"))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    faults = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"), *map(count, ("blank", "duplicate", "truncated")))
    same = lambda a, b: a["conv_id"].eqNullSafe(b["conv_id"])
    report = faults.join(chats, same(faults, chats)).join(letters, same(faults, letters)).select(
        faults["*"], "illegal", "cost", "audit")

    edits = chosen.select("conv_id", "start", F.posexplode("edits").alias("step", "e")).where("e.edit <> 'D'")
    edits = edits.select("conv_id", F.struct("start", "step").alias("position"), "e.edit", F.col("e.role").alias("new"), (F.col("start") + F.col("e.row")).alias("place"))
    full = F.when(F.col("new") == "u", "user").otherwise("assistant")
    repaired = edits.join(rows.select("place", "role", "text"), "place", "left").select(
        "conv_id", "position", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(full).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def digests(report: DataFrame, repaired: DataFrame) -> DataFrame:
    """``report`` with a SHA-256 digest of each repaired conversation, ``role:text`` lines in order."""
    line = F.struct("position", F.concat("role", F.lit(":"), "text").alias("line"))
    said = repaired.groupBy(F.col("conv_id").alias("id")).agg(F.sort_array(F.collect_list(line)).alias("said"))
    text = F.coalesce(F.array_join("said.line", "\n"), F.lit(""))
    return report.join(said, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(*report.columns, F.sha2(text, 256).alias("repaired_sha256"))
