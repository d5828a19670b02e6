"""Secrets in documents: passwords, access keys, tokens.

The rules' patterns are compiled into one deterministic automaton: their states are combined
by subset construction, merged by minimisation and laid out as one array of transitions. A
single pass over the bytes then serves all rules. Texts are cut after bytes that lead every
state back to the start, so no match is cut and thousands of stretches advance side by side
in numpy. Exact spans are taken only in the texts and for the rules that the automaton reports.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from re import _constants as op
from re import _parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import text_or_empty


class Rule(NamedTuple):
    """``trigger`` must occur wherever ``pattern`` has a match that counts: one whose ``group``
    has at least ``least`` characters. Triggers are ASCII and cannot match a line break."""

    kind: str
    pattern: str
    trigger: str
    group: int = 0
    least: int = 0


_NAME = "(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
_ASSIGN = _NAME + """["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]%s)"""

BASE_RULES = (
    Rule("assign", _ASSIGN % "+", _ASSIGN % "{6}", group=1, least=6),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16}", least=20),
    Rule("hex", "[0-9a-f]+", "[0-9a-f]{24}", least=24),
)

#: A private key up to its END line; without one, up to the last line of base64 after the headers.
_PEM = (
    r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----"
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END \1-----"
    r"|(?:[ \t]*\r?\n[A-Za-z-]+:[^\r\n]*)*(?:[ \t]*\r?\n)?"
    r"(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/=]+(?=[ \t]*(?:[\r\n]|\Z)))+)?"
)

#: Tokens that well-known services mark with a prefix, and private keys in PEM files.
PREFIX_RULES = (
    Rule("github", "gh[opsu]_[A-Za-z0-9]+", "gh[opsu]_[A-Za-z0-9]{4}", least=40),
    Rule("google", "AIza[A-Za-z0-9_-]+", "AIza[A-Za-z0-9_-]{4}", least=39),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]{4}", least=20),
    Rule("private_key", _PEM, "PRIVATE KEY-----"),
)

RULES = BASE_RULES + PREFIX_RULES


class Automaton(NamedTuple):
    """Transitions by state and class of bytes; the rules that end in each state, as bits."""

    classes: np.ndarray  # of each byte
    steps: np.ndarray  # [state, class]
    ends: np.ndarray
    resets: np.ndarray  # for each byte: does it lead every state to the start?


def _positions(patterns: tuple[str, ...]) -> tuple[list[tuple[frozenset[int], set[int]]], list[set[int]], dict[int, int]]:
    """All patterns as one automaton with free moves: (bytes, targets) and free moves by state,
    and the rule that ends in a state. State 0 is the start."""
    moves: list[tuple[frozenset[int], set[int]]] = [(frozenset(), set())]
    free: list[set[int]] = [set()]

    def state(letters: frozenset[int] = frozenset()) -> int:
        moves.append((letters, set()))
        free.append(set())
        return len(moves) - 1

    def add(items, at: int) -> int:
        for kind, value in items:
            if kind in (op.LITERAL, op.IN):
                parts = [(kind, value)] if kind is op.LITERAL else value
                letters = frozenset(
                    b for k, v in parts for b in ([v] if k is op.LITERAL else range(v[0], v[1] + 1))
                )
                here, after = state(letters), state()
                free[at].add(here)
                moves[here][1].add(after)
                at = after
            elif kind is op.SUBPATTERN:
                at = add(value[-1], at)
            elif kind is op.BRANCH:
                joined = state()
                for way in value[1]:
                    free[add(way, at)].add(joined)
                at = joined
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    at = add(inner, at)
                if most is op.MAXREPEAT:
                    again, joined = state(), state()
                    free[at].add(again)
                    free[add(inner, again)].add(again)
                    free[again].add(joined)
                    at = joined
                else:
                    joined = state()
                    for _ in range(most - least):
                        free[at].add(joined)
                        at = add(inner, at)
                    free[at].add(joined)
                    at = joined
            else:
                raise ValueError(f"patterns cannot use {kind}")
        return at

    return moves, free, {add(_parser.parse(p), 0): rule for rule, p in enumerate(patterns)}


@functools.cache
def compile_automaton(patterns: tuple[str, ...]) -> Automaton:
    """One automaton that reports, at each byte, which patterns have a match that ends there."""
    moves, free, final = _positions(patterns)

    def closed(states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            new = free[todo.pop()] - found
            found |= new
            todo += new
        return frozenset(s for s in found if moves[s][0] or s in final)

    sets = sorted({letters for letters, _ in moves if letters}, key=sorted)
    kinds = {}
    classes = np.array([kinds.setdefault(tuple(b in x for x in sets), len(kinds)) for b in range(256)])
    example = [int(np.argmax(classes == c)) for c in range(len(kinds))]
    start = closed({0})
    after = {s: closed(moves[s][1]) for s in range(len(moves)) if moves[s][0]}
    numbers, order, steps = {start: 0}, [start], []
    for here in order:  # grows while it is read
        row = []
        for byte in example:
            there = start.union(*(after[s] for s in here if s in after and byte in moves[s][0]))
            if there not in numbers:
                numbers[there] = len(order)
                order.append(there)
            row.append(numbers[there])
        steps.append(row)
    table = np.array(steps)
    ends = np.array([sum(1 << final[s] for s in here if s in final) for here in order])
    # Minimisation: split groups of states until all states of a group step into the same groups.
    group, size = np.unique(ends, return_inverse=True)[1], 0
    while group.max() + 1 != size:
        size = group.max() + 1
        group = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
    _, member = np.unique(group, return_index=True)
    rename = np.argsort(np.argsort(member))  # the start stays state 0
    group, member = rename[group], np.sort(member)
    small = group[table[member]]
    return Automaton(classes.astype(np.uint8), small.astype(np.int32), ends[member], (small == 0).all(0)[classes])


#: Stretches are cut at the first reset after this many bytes.
STRETCH = 1024


def scan(automaton: Automaton, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text ``data[bounds[i]:bounds[i + 1]]``, the rules found in it, as bits."""
    texts = len(bounds) - 1
    found = np.zeros(texts, np.int64)
    if not len(data):
        return found
    resets = np.flatnonzero(automaton.resets[data]) + 1
    if len(resets):
        cuts = resets[np.minimum(np.searchsorted(resets, np.arange(STRETCH, len(data), STRETCH)), len(resets) - 1)]
    else:
        cuts = resets
    edges = np.unique(np.concatenate([bounds, cuts]))
    edges = edges[(edges >= bounds[0]) & (edges <= bounds[-1])]
    starts, lengths = edges[:-1], np.diff(edges)
    longest_first = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[longest_first], lengths[longest_first]
    width = automaton.steps.shape[1]
    steps = (automaton.steps * width).ravel()
    ends = np.repeat(automaton.ends, width)
    letters = automaton.classes[data]
    state, hits = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int64)
    going = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    for at, n in enumerate(going):
        state = steps[state[:n] + letters[starts[:n] + at]]
        hits[:n] |= ends[state]
    np.bitwise_or.at(found, np.searchsorted(bounds, starts, side="right") - 1, hits)
    return found


@functools.cache
def _exact(pattern: str) -> re.Pattern[str]:
    return re.compile(pattern)


def spans(text: str, rules: tuple[Rule, ...]) -> list[tuple[int, int, int]]:
    """(start, number of the rule, end) of the leftmost matches of each rule that count."""
    return sorted(
        (m.start(), number, m.end())
        for number, rule in enumerate(rules)
        if rule is not None
        for m in _exact(rule.pattern).finditer(text)
        if m.end(rule.group) - m.start(rule.group) >= rule.least
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``; ``spans`` is an array of
    (``kind``, ``start``, ``stop``) in code points, ordered by start, then as the rules are listed.

    Matches of one rule do not overlap; those of different rules may. A null or empty text has
    none. Other columns are ignored.
    """
    automaton = compile_automaton(tuple(rule.trigger for rule in rules))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            _, offsets, values = texts.buffers()
            bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(values, np.uint8) if values and values.size else np.zeros(0, np.uint8)
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            hits = scan(automaton, data[: bounds[-1]], bounds)
            for row in np.flatnonzero(hits):
                reported = tuple(r if hits[row] >> i & 1 else None for i, r in enumerate(rules))
                text = texts[int(row)].as_py().decode("utf-8", "replace")
                found[row] = [
                    {"kind": rules[n].kind, "start": start, "stop": stop} for start, n, stop in spans(text, reported)
                ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(span))], names=["doc_id", "spans"]
            )

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text"))
    return texts.mapInArrow(search, "doc_id bigint, spans array<struct<kind: string, start: bigint, stop: bigint>>")
