"""Secret scan: one combined automaton reads every byte once for all rules.

The rules' patterns are compiled into a single minimal automaton whose tables
travel to the tasks.  Inside a task many stretches of text advance together,
one byte a step; wherever the automaton accepts, the stretch since it last
stood in its start state is resolved into exact spans by each reported rule's
own small automaton: leftmost, longest and non-overlapping per rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.automaton import Automaton, compile_patterns
from adspark.llm.batches import batch, by_bytes, joined


@dataclass(frozen=True)
class Rule:
    """A kind of secret: `lead` then `value`.  Shorter values or matches are dropped after matching."""

    kind: str
    lead: str
    value: str
    min_value: int = 1
    min_match: int = 1


def _either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(_either_case(w) for w in ("password", "passwd", "secret", "token", "api_?key"))

BASE_RULES = (
    Rule("assign", f"({_NAMES})[\"']?\\x20*[:=]\\x20*[\"']?", "[A-Za-z0-9+/_.=-]+", min_value=6),
    Rule("access", "AKIA", "[A-Z0-9]+", min_match=20),
    # A run of 24 or more hexadecimal digits; counting inside the automaton keeps ordinary words silent.
    Rule("hex", "", "[0-9a-f]{24,}"),
)

RULES = BASE_RULES + (
    Rule("private_key", "-----BEGIN ", "[A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", "gh[pousr]_", "[A-Za-z0-9]+", min_match=40),
    Rule("chat_token", "xox[abprs]-", "[A-Za-z0-9-]+", min_match=20),
)

# Text handled at once in a task, and the length at which it is cut into stretches that advance together.
SLICE_BYTES = 4 << 20
STRETCH_BYTES = 1024
# With fewer stretches left, stepping them one after another is faster than together.
FEW_STRETCHES = 64


def _states(machine: Automaton, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The searching automaton's state after each byte, restarting at `starts`."""
    resets = np.flatnonzero((machine.table == 0).all(axis=0)[data])
    marks = np.searchsorted(resets, np.arange(STRETCH_BYTES, len(data), STRETCH_BYTES))
    cuts = resets[marks[marks < len(resets)]] + 1
    begin = np.unique(np.concatenate([starts[starts < len(data)], cuts[cuts < len(data)]]))
    length = np.diff(np.append(begin, len(data)))
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    flat, states = machine.table.reshape(-1), np.zeros(len(data), np.uint16)
    now = np.zeros(len(begin), np.int32)
    active = np.searchsorted(-length, -np.arange(length[0] + 1), side="left")
    step = 0
    while step < length[0] and active[step] >= FEW_STRETCHES:
        n = active[step]
        at = begin[:n] + step
        now = flat[(now[:n] << 8) + data[at]].astype(np.int32)
        states[at] = now
        step += 1
    if step < length[0]:
        rows = machine.table.tolist()
        for k in range(active[step]):
            state, low, out = int(now[k]), begin[k] + step, []
            for byte in data[low:begin[k] + length[k]].tobytes():
                state = rows[state][byte]
                out.append(state)
            states[low:low + len(out)] = out
    return states


def _longest(machine: Automaton, rows: list, text: bytes, start: int) -> int:
    """End of the longest match that starts at `start`, or -1; `rows` is the machine's table as lists."""
    state, last = 0, -1
    for at in range(start, len(text)):
        state = rows[state][text[at]]
        if state == machine.dead:
            break
        if machine.accepts[state]:
            last = at + 1
    return last


class Scanner:
    """The compiled rules; `spans` finds the secrets of many texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.search = compile_patterns([r.lead + r.value for r in rules], search=True)
        self.exact = [self._anchored(r.lead + r.value) for r in rules]
        self.leads = [self._anchored(r.lead) for r in rules]

    @staticmethod
    def _anchored(pattern: str) -> tuple[Automaton, list]:
        machine = compile_patterns([pattern], search=False)
        return machine, machine.table.tolist()

    def _resolve(self, number: int, text: bytes) -> Iterator[tuple[int, int]]:
        rule, at = self.rules[number], 0
        while at < len(text):
            end = _longest(*self.exact[number], text, at)
            if end < 0:
                at += 1
                continue
            value_at = max(at, _longest(*self.leads[number], text[:end], at))
            if end - at >= rule.min_match and end - value_at >= rule.min_value:
                yield at, end
            at = end

    def spans(self, data: np.ndarray, starts: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
        """Row number -> (start, end, rule) spans in code points, ordered by start, then rule."""
        found: dict[int, list] = {}
        if not len(data):
            return found
        states = _states(self.search, data, starts[:-1])
        masks = self.search.accepts[states]
        hits = np.flatnonzero(masks)
        if not len(hits):
            return found
        idle = np.flatnonzero(states == 0)
        after = np.searchsorted(idle, hits)
        row = np.searchsorted(starts, hits, side="right") - 1
        low = np.maximum(np.where(after > 0, idle[np.maximum(after - 1, 0)] + 1, 0), starts[row])
        high = np.minimum(np.append(idle, len(data))[after], starts[row + 1])
        regions, first = np.unique(low, return_index=True)
        seen = np.bitwise_or.reduceat(masks[hits], first)
        for k, region in enumerate(regions):
            h = first[k]
            text = data[region:high[h]].tobytes()
            head = data[starts[row[h]]:region]
            # Continuation bytes of UTF-8 do not start a code point.
            skipped = len(head) - int(np.count_nonzero((head & 0xC0) == 0x80))
            spans = found.setdefault(int(row[h]), [])
            for number in range(len(self.rules)):
                if seen[k] >> number & 1:
                    for a, b in self._resolve(number, text):
                        start = skipped + sum(c & 0xC0 != 0x80 for c in text[:a])
                        spans.append((start, start + b - a, number))
        for spans in found.values():
            spans.sort(key=lambda s: (s[0], s[2]))
        return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its id and `spans`, an array of (kind, start, end).

    Positions count code points, the end is exclusive, and spans are ordered
    by start, then by the rules' order.  Null and empty texts have no spans.
    Rules match ASCII text, so a span holds as many code points as bytes.
    """
    scanner = Scanner(rules)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, "text", SLICE_BYTES):
            found = scanner.spans(*joined(part.column("text")))
            spans = [[{"kind": rules[n].kind, "start": a, "end": b} for a, b, n in found.get(k, ())]
                     for k in range(part.num_rows)]
            schema = pa.schema([("id", part.schema.field("id").type), ("spans", pa.list_(span))])
            yield batch(schema, part.column("id"), spans)

    found = source.mapInArrow(scan, f"id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint>>")
    return found.withColumnRenamed("id", id_col)


def spans_text(spans) -> F.Column:
    """Spans as `kind:start:end`, comma-joined."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each base kind, a digest of the base spans, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(r.kind).eqNullSafe)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return find_secrets(docs).select("doc_id", *counts, F.sha2(spans_text(base), 256).alias("base_sha256"),
                                     spans_text(F.col("spans")).alias("spans"))
