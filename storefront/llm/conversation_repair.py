"""The structure of conversations: its faults, and the cheapest edits that mend it.

A sound conversation is empty, or an optional system turn and then one or more pairs of a user
and an assistant turn.  A role counts by its first letter.  Turns are blank, duplicate (an
earlier turn has the same role and text) or truncated (the text does not end in . ! or ?).
The edits are

* D, delete a turn, for 4: the only choice for blank and duplicate turns
* I, insert an empty user or assistant turn, for 3
* K, keep a turn
* R, make it a user or assistant turn, for 3

and a truncated turn that stays costs 3 more.  Of the cheapest edits the first in the
alphabet are taken.  They are found by iterative-deepening A*: a depth-first search in
alphabetical order under a bound on the cost, which rises until a path gets through; states that
failed with as much to spend are not entered again.

A conversation is searched in stretches of ``STRETCH`` turns, once for each role that may come
before and after, and the stretches are put together in order.  So time stays in proportion to
its length, and turns leave memory as soon as all paths that may still win agree on them.

Turns are ordered by turn (nulls first), role and text.  Null roles and texts count as empty.
Rows without a conversation id make up a conversation of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRETCH = 6
SPREAD = 7  # no role to go on from is worth more than this against another
ROLES = {"u": "user", "a": "assistant"}
START, END = "-", "."
AFTER = {START: "u", "s": "u", "u": "a", "a": "u"}
BLANKS = " \t\n\x0b\x0c\r"


def _edits(code: str, last: str) -> list[tuple[str, int, int, str]]:
    """What can be done at a turn after one of role ``last``: letter, cost, turns passed, role then last.

    ``code`` is s, u, a or o (another role), a capital if truncated; x must go; END is the end.
    """
    insert = ("I", 3, 0, AFTER[last])
    if code == END:
        return [("", 0, 1, END), insert] if last in (START, "a") else [insert]
    if code == "x":
        return [("D", 4, 1, last), insert]
    role, more = code.lower(), 3 * code.isupper()
    keep = [("K", more, 1, role)] if role == AFTER[last] or (last, role) == (START, "s") else []
    return [("D", 4, 1, last), insert, *keep, ("R", 3 + more, 1, AFTER[last])]


EDITS = {(code, last): _edits(code, last) for code in "suaoSUAOx" + END for last in AFTER}


@lru_cache(maxsize=1 << 16)
def cheapest(codes: str, last: str) -> dict[str, tuple[int, str]]:
    """For each role that may come last after these turns: the cost and letters of the best edits.

    Nothing is inserted after the final turn.  Roles that cost SPREAD more than another are left out.
    """
    least = [0] * (len(codes) + 1)  # what the turns from each place on cost at least
    for i in range(len(codes) - 1, -1, -1):
        least[i] = least[i + 1] + (4 if codes[i] == "x" else 3 * codes[i].isupper())
    found: dict[str, tuple[int, str]] = {}
    bound = least[0]
    while bound <= min((cost for cost, _ in found.values()), default=bound) + SPREAD:
        beyond = []

        def search(i: int, last: str, left: int) -> str | None:
            if i == len(codes):
                return "" if last == end else None
            if failed.get((i, last), -1) >= left:
                return None
            for letter, cost, passed, then in EDITS[codes[i], last]:
                over = least[i + passed] + cost - left
                if over > 0:
                    beyond.append(bound + over)
                elif (path := search(i + passed, then, left - cost)) is not None:
                    return letter + path
            failed[i, last] = left
            return None

        for end in (END,) if codes.endswith(END) else AFTER:
            failed: dict[tuple[int, str], int] = {}
            if end not in found and (path := search(0, last, bound)) is not None:
                found[end] = (bound, path)
        if len(found) == (1 if codes.endswith(END) else len(AFTER)):
            break
        bound = min(beyond)
    return found


class Conversation:
    """Takes one conversation's turns in order and reports on it."""

    def __init__(self):
        self.turns, self.gap_start, self.gap_end = 0, None, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.seen: set[bytes] = set()
        self.before, self.codes = None, ""
        self.open: list[tuple[str, str]] = []  # turns whose edits are not settled
        self.paths = {START: (0, 0, [])}  # by last role: cost, place in the alphabet, letters of each open stretch
        self.audit, self.last, self.repaired, self.lines = [], START, hashlib.sha256(), 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.gap_end:
            self.turns += 1
            self.gap_start, self.gap_end = turn if self.gap_start is None else self.gap_start, turn
        self.faults["illegal"] += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        shown = text.rstrip(BLANKS)
        fault = "blank" if not shown else "duplicate" if digest in self.seen else "truncated" if shown[-1] not in ".!?" else None
        self.seen.add(digest)
        if fault:
            self.faults[fault] += 1
        code = role[0] if role[:1] in ("s", "u", "a") else "o"
        self.codes += "x" if fault in ("blank", "duplicate") else code.upper() if fault else code
        self.open.append((role, text))
        if len(self.codes) == STRETCH:
            self._search()

    def _search(self) -> None:
        """Lengthen the paths by the waiting turns, and settle what all of them agree on."""
        found: dict[str, tuple[int, int, str, list[str]]] = {}
        for last, (cost, place, letters) in self.paths.items():
            for then, (more, path) in cheapest(self.codes, last).items():
                new = (cost + more, place, path, letters)
                if then not in found or new[:3] < found[then][:3]:
                    found[then] = new
        least, order = min(x[0] for x in found.values()), sorted(found, key=lambda then: found[then][1:3])
        self.paths = {then: (cost, order.index(then), [*letters, path]) for then, (cost, _, path, letters) in found.items() if cost <= least + SPREAD}
        self.codes = ""
        open_letters = [letters for _, _, letters in self.paths.values()]
        agreed = 0
        while agreed < len(open_letters[0]) and len({letters[agreed] for letters in open_letters}) == 1:
            self._settle(open_letters[0][agreed])
            agreed += 1
        for letters in open_letters:
            del letters[:agreed]

    def _settle(self, letters: str) -> None:
        at = 0
        for letter in letters:
            role, text = ("", "") if letter == "I" else self.open[at]
            at += letter != "I"
            if letter == "D":
                continue
            self.last = role[0] if letter == "K" else AFTER[self.last]
            self.repaired.update(f"{chr(10) if self.lines else ''}{role if letter == 'K' else ROLES[self.last]}:{text}".encode())
            self.lines += 1
        self.audit.append(letters)
        del self.open[:at]

    def report(self) -> dict:
        self.codes += END
        self._search()
        gaps = self.gap_end - self.gap_start + 1 - self.turns if self.turns else 0
        return {"gaps": gaps, **self.faults, "cost": self.paths[END][0], "audit": "".join(self.audit), "repaired_sha256": self.repaired.hexdigest()}


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair(df: DataFrame) -> DataFrame:
    """A row per conversation: conv_id, missing turn numbers (gaps), faults, the edits (audit), their cost and a digest.

    ``repaired_sha256`` is of role:text of all turns after the edits, one a line.  One
    conversation's turns pass through one task in order, as a digest needs.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = df.select("conv_id", F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"))
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    names = [field.split(" ")[0] for field in REPORT.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, conversation, done = None, None, []

        def table() -> pa.RecordBatch:
            columns = [pa.array([k for k, _ in done], kind), *(pa.array([r[c] for _, r in done]) for c in names)]
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", *names])

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for k, turn, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conversation is None or k != key:
                    if conversation is not None:
                        done.append((key, conversation.report()))
                    key, conversation = k, Conversation()
                conversation.add(turn, role, text)
            if done:
                yield table()
                done.clear()
        if conversation is not None:
            done.append((key, conversation.report()))
            yield table()

    return dealt.mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {REPORT}")
