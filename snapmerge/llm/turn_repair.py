"""Repair the turn structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's turn.
The cheapest edits come from a dynamic programme over the turns, from last to first: what the rest costs, for
each state that the repaired turns so far can be in. The costs are stored at checkpoints about a square root of
the length apart. Walking forward, each block's costs are worked out again from its end, and at every step the
edit with the least initial that still meets them is taken.

A task streams its conversations twice in turn order, first without texts to find the costs, then with them to
write the repaired turns. It holds one byte a turn and never a whole conversation's texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = "sua"
SOUND, MUST_GO, TRUNCATED = 0, 1, 2
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# States: nothing yet, after the system's turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
END_COSTS = (0, 2 * INSERT, INSERT, 0)
#: The state after a user's or an assistant's turn is added: the only one of the two that may come next.
NEXT = (USER, USER, ASSISTANT, USER)
_ADDED = {USER: "user", ASSISTANT: "assistant"}


def turn_code(initial: str, fault: int) -> int:
    """A turn as one small number: its role's initial (3 for any other role) and its fault."""
    return 3 * (ROLES.find(initial) if initial and initial in ROLES else 3) + fault


def _kept(code: int, state: int) -> int | None:
    """The state after a turn is kept as it is, if its role may come next."""
    role = code // 3
    if role == 0:
        return SYSTEM if state == START else None
    return role + 1 if role < 3 and NEXT[state] == role + 1 else None


def _options(code: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in a state, by their initials: initial, cost, next state."""
    fault = code % 3
    found = [("D", DELETE, state)]
    if fault != MUST_GO:
        extra = CUT_OFF if fault == TRUNCATED else 0
        if (after := _kept(code, state)) is not None:
            found.append(("K", extra, after))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


OPTIONS = [[_options(code, state) for state in range(4)] for code in range(12)]


def costs_before(code: int, after: tuple) -> tuple:
    """Cost of a turn and all after it, per state before it, from the costs after it."""
    own = [min(cost + after[to] for _, cost, to in OPTIONS[code][state]) for state in range(4)]
    user, assistant = min(own[USER], INSERT + own[ASSISTANT]), min(own[ASSISTANT], INSERT + own[USER])
    return min(own[START], INSERT + user), min(own[SYSTEM], INSERT + user), user, assistant


class RepairPlan:
    """The cheapest edits of a conversation, the ASCII-least ones on ties, in order."""

    def __init__(self, codes: bytes):
        self.codes, self.step = codes, max(1, isqrt(len(codes)))
        self.saved = {}
        costs = END_COSTS
        for i in range(len(codes) - 1, -1, -1):
            costs = costs_before(codes[i], costs)
            if i % self.step == 0:
                self.saved[i] = costs
        self.cost = costs[START]

    def edits(self) -> Iterator[tuple[int | None, str, int]]:
        """Per edit the turn's number (None past the last), the edit's initial and the state after it."""
        state, codes = START, self.codes
        for first in range(0, len(codes), self.step):
            last = min(first + self.step, len(codes))
            block = [self.saved.get(last, END_COSTS)]
            for i in range(last - 1, first - 1, -1):
                block.append(costs_before(codes[i], block[-1]))
            block.reverse()
            for i in range(first, last):
                left, after, done = block[i - first], block[i - first + 1], False
                while not done:
                    choices = [(e, to, True) for e, cost, to in OPTIONS[codes[i]][state] if cost + after[to] == left[state]]
                    if INSERT + left[NEXT[state]] == left[state]:
                        choices.append(("I", NEXT[state], False))
                    edit, state, done = min(choices)
                    yield i, edit, state
        while END_COSTS[state]:
            state = NEXT[state]
            yield None, "I", state


def _or_space(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(" "))


class _Conversation:
    """What the first pass over a conversation gathers, and the repaired text that the second one hashes."""

    def __init__(self, conv_id: object):
        self.conv_id, self.codes, self.faults = conv_id, bytearray(), [0, 0, 0, 0]
        self.illegal, self.last = 0, None
        self.low = self.high = None
        self.turns = 0
        self.plan = None

    def see(self, turn: int | None, initial: str, fault: int) -> None:
        self.codes.append(turn_code(initial, (SOUND, MUST_GO, MUST_GO, TRUNCATED)[fault]))
        self.faults[fault] += 1
        self.illegal += self.last is not None and self.last + initial not in ("su", "ua", "au")
        self.last = initial
        if turn is not None and turn != self.high:
            self.low, self.high, self.turns = turn if self.low is None else self.low, turn, self.turns + 1

    def start_repair(self) -> None:
        self.plan = RepairPlan(bytes(self.codes))
        self.edits, self.audit, self.hash, self.any = self.plan.edits(), [], sha256(), False

    def _write(self, role: str, text: str) -> None:
        self.hash.update((("\n" if self.any else "") + f"{role}:{text}").encode())
        self.any = True

    def repair(self, role: str, text: str) -> None:
        for _, edit, state in self.edits:
            self.audit.append(edit)
            if edit == "I":
                self._write(_ADDED[state], "")
                continue
            if edit != "D":
                self._write(role if edit == "K" else _ADDED[state], text)
            return

    def result(self) -> tuple:
        for _, edit, state in self.edits:
            self.audit.append(edit)
            self._write(_ADDED[state], "")
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults[1:], self.illegal, self.plan.cost, "".join(self.audit), self.hash.hexdigest()


RESULT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the SHA-256 of the repaired turns.

    Turns are taken in ascending order, null ones first and equal ones by role and text; a null role or text is
    read as one space. A turn's first fault counts: ``blank``; ``duplicate`` of an earlier role and text;
    ``truncated``, not ending in ``.``, ``!`` or ``?``. ``gaps`` are missing turn numbers, ``illegal`` neighbouring
    roles that may not follow one another. Roles count by their first letter.

    Edits: (K)eep costs 0; (R)erole to user or assistant 1; (D)elete 2, which blank and duplicate turns require;
    (I)nsert an empty user's or assistant's turn 5. A truncated turn that stays adds 5. ``audit`` holds the
    initials. Rows with a null id form one conversation. Other columns are not read; no rows give no rows.
    """
    solid = r"[^\x20\x09-\x0D]"
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = turns.select(F.col(id_column).alias("conv_id"), F.col(turn_column).cast("bigint").alias("turn"), _or_space(role_column).alias("role"), _or_space(text_column).alias("text"))
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same) > 1)
    fault = F.when(~F.col("text").rlike(solid), 1).when(F.col("copy"), 2).when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 3).otherwise(0)
    rows = rows.withColumn("fault", fault).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("again"))
    rows = rows.sortWithinPartitions("conv_id", "again", "turn", "role", "text", "copy")
    id_type = rows.schema["conv_id"].dataType.simpleString()
    streamed = rows.select("conv_id", "again", "turn", "role", F.when(F.col("again"), F.col("text")).alias("text"), "fault")

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            key_type = batch.schema.field(0).type
            for conv_id, again, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now.conv_id != conv_id:
                    if now:
                        done.append(now.result())
                    now = _Conversation(conv_id)
                if not again:
                    now.see(turn, role[:1], fault)
                    continue
                if not now.plan:
                    now.start_repair()
                now.repair(role, text)
            if done:
                yield _result_rows(done, key_type)
                done = []
        if now:
            yield _result_rows([now.result()], key_type)

    return streamed.mapInArrow(repaired, f"conv_id {id_type}, {', '.join(f'{c} bigint' for c in RESULT)}, audit string, repaired_sha256 string")


def _result_rows(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    ids, *numbers, audits, hashes = zip(*rows)
    columns = [pa.array(ids, key_type), *(pa.array(n, pa.int64()) for n in numbers), pa.array(audits), pa.array(hashes)]
    return pa.RecordBatch.from_arrays(columns, names=["conv_id", *RESULT, "audit", "repaired_sha256"])
