"""Secrets in text, found by one deterministic automaton for all rules.

Every rule is a regular expression. The rules are compiled together: into a nondeterministic
automaton that can begin a match at any byte, then by subset construction into a deterministic one,
which is minimised and stored as transition arrays. One pass over a text's bytes follows it.

The automaton is in its start state wherever no rule's match is under way, so the bytes between two
such places can be judged alone. Where a state inside such a stretch says that some rule has its
match, that rule's own automaton marks the exact spans of the stretch: leftmost, longest, not
overlapping. Everywhere else the one pass is all that happens.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from operator import getitem

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table

@dataclass(frozen=True)
class Rule:
    """``pattern`` finds a match and ``least`` is the least length of its last repeated part.

    The shared automaton looks for a last part of ``screen`` or more, which keeps it small: it need
    only be large for rules that would otherwise match in ordinary text.

    Patterns know literals, ``[...]`` with ranges, ``(a|b)``, ``?``, ``*`` and ``+`` over ASCII.
    The last item must be a ``+``; shorter matches use up their text but are not reported.
    """

    kind: str
    pattern: str
    least: int = 1
    screen: int = 1
    any_case: bool = False


#: Values assigned to a secret's name, cloud access keys, long hex strings and private key headers.
RULES = (
    Rule("assign", "(password|passwd|secret|token|api_?key)[\"']?[ ]*[:=][ ]*[\"']?[A-Za-z0-9+/_.=-]+", 6, any_case=True),
    Rule("access", "AKIA[A-Z0-9]+", 16),
    Rule("hex", "[0-9a-f]+", 24, screen=24),
    Rule("private", "-----BEGIN [A-Z ]*PRIVATE KEY-+"),
)


class _Nfa:
    """States with moves on byte sets and free moves, built from a pattern's text."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.free) - 1

    def add(self, rule: Rule, least: int) -> tuple[int, int]:
        """First and last state of a rule whose last part is repeated ``least`` times or more."""
        self.text, self.at, self.any_case, self.least = rule.pattern, 0, rule.any_case, least
        return self._choice()

    def _choice(self) -> tuple[int, int]:
        first, last = self.state(), self.state()
        while True:
            start, end = self._sequence()
            self.free[first].append(start)
            self.free[end].append(last)
            if self.text[self.at:self.at + 1] != "|":
                return first, last
            self.at += 1

    def _sequence(self) -> tuple[int, int]:
        first = last = self.state()
        while self.at < len(self.text) and self.text[self.at] not in "|)":
            begun = self.at
            start, end = self._item()
            sign = self.text[self.at:self.at + 1]
            if sign in ("?", "*"):
                self.free[start].append(end)
            if sign in ("*", "+"):
                self.free[end].append(start)
            self.free[last].append(start)
            last = end
            if sign and sign in "?*+":
                self.at += 1
            if sign == "+" and self.at == len(self.text):
                for _ in range(self.least - 1):  # more of the last part, each as often as it likes
                    self.at = begun
                    start, end = self._item()
                    self.free[last].append(start)
                    self.free[end].append(start)
                    last = end
                self.at = len(self.text)
        return first, last

    def _item(self) -> tuple[int, int]:
        char = self.text[self.at]
        self.at += 1
        if char == "(":
            inner = self._choice()
            self.at += 1
            return inner
        chars = {char}
        if char == "[":
            end = self.text.index("]", self.at + 1)
            body, self.at = self.text[self.at:end], end + 1
            chars = set()
            while body:
                if len(body) > 2 and body[1] == "-":
                    chars |= {chr(c) for c in range(ord(body[0]), ord(body[2]) + 1)}
                    body = body[3:]
                else:
                    chars.add(body[0])
                    body = body[1:]
        if self.any_case:
            chars |= {c.swapcase() for c in chars}
        first, last = self.state(), self.state()
        self.moves[first].append((frozenset(map(ord, chars)), last))
        return first, last

    def closure(self, states: set[int]) -> frozenset[int]:
        found, rest = set(states), list(states)
        while rest:
            for to in self.free[rest.pop()]:
                if to not in found:
                    found.add(to)
                    rest.append(to)
        return frozenset(found)


@dataclass(frozen=True)
class Dfa:
    """Transition arrays: ``rows[state][byte_class[byte]]``; ``accepts`` names each state's rules.

    State 0 is the start. -1 in a row leads nowhere.
    """

    byte_class: bytes
    rows: tuple[tuple[int, ...], ...]
    accepts: tuple[frozenset[int], ...]


def _byte_classes(nfa: _Nfa) -> tuple[bytes, list[int]]:
    """A class for each byte, with equal ones for bytes that no move tells apart, and one byte of each."""
    sets = {chars for moves in nfa.moves for chars, _ in moves}
    groups: dict[tuple[bool, ...], list[int]] = defaultdict(list)
    for byte in range(256):
        groups[tuple(byte in chars for chars in sets)].append(byte)
    classes = bytearray(256)
    for number, group in enumerate(groups.values()):
        for byte in group:
            classes[byte] = number
    return bytes(classes), [group[0] for group in groups.values()]


def compile_rules(rules: list[tuple[Rule, int]], anywhere: bool) -> Dfa:
    """One minimal automaton for all ``(rule, least length of the last part)``.

    With ``anywhere`` a match can begin at every byte, else only at the first.
    """
    nfa = _Nfa()
    ends = [nfa.add(rule, least) for rule, least in rules]
    classes, samples = _byte_classes(nfa)
    start = nfa.closure({first for first, _ in ends})
    numbers, order, rows = {start: 0}, [start], []
    for states in order:
        row = []
        for byte in samples:
            reached = {to for s in states for chars, to in nfa.moves[s] if byte in chars}
            after = nfa.closure(reached) | (start if anywhere else frozenset())
            if not after:
                row.append(-1)
                continue
            if after not in numbers:
                numbers[after] = len(order)
                order.append(after)
            row.append(numbers[after])
        rows.append(row)
    accepts = [frozenset(i for i, (_, last) in enumerate(ends) if last in states) for states in order]
    return _minimal(Dfa(classes, tuple(map(tuple, rows)), tuple(accepts)))


def _minimal(dfa: Dfa) -> Dfa:
    """Merge states that no text tells apart: split by rules, then by where the bytes lead."""
    names: dict = {}
    part = [names.setdefault(x, len(names)) for x in dfa.accepts]
    count = 0
    while len(names) > count:
        count, names = len(names), {}
        part = [names.setdefault((part[s], *(part[to] if to >= 0 else -1 for to in row)), len(names))
                for s, row in enumerate(dfa.rows)]
    rows, accepts = [()] * len(names), [frozenset()] * len(names)
    for s, row in enumerate(dfa.rows):
        rows[part[s]] = tuple(part[to] if to >= 0 else -1 for to in row)
        accepts[part[s]] = dfa.accepts[s]
    return Dfa(dfa.byte_class, tuple(rows), tuple(accepts))


class SecretScanner:
    """Finds the spans of all rules in UTF-8 texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.all = compile_rules([(r, r.screen) for r in rules], anywhere=True)
        self.each = [compile_rules([(r, 1)], anywhere=False) for r in rules]
        self.long = [compile_rules([(r, r.least)], anywhere=False) for r in rules]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_tables"}

    def _linked(self) -> tuple[list, list]:
        """The automaton as arrays that hold the next state's array for each byte.

        The first one stops at the first state with a match, which tells whether there is any.
        """
        if not hasattr(self, "_tables"):
            steps = [[None] * 256 for _ in self.all.rows]
            for step, row, rules in zip(steps, self.all.rows, self.all.accepts):
                step[:] = [step if rules else steps[row[c]] for c in self.all.byte_class]
            flat = [self.all.rows[s][c] for s in range(len(self.all.rows)) for c in self.all.byte_class]
            hit = {id(step) for step, rules in zip(steps, self.all.accepts) if rules}
            self._tables = steps[0], hit, flat
        return self._tables

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """``(start, end, rule number)`` in code points, sorted."""
        first, hit, flat = self._linked()
        if id(reduce(getitem, text, first)) not in hit:
            return []
        found, state, begun, rules = [], 0, 0, set()
        accepts = self.all.accepts
        for at, byte in enumerate(text):
            state = flat[state << 8 | byte]
            if not state:
                for rule in rules:
                    found += self._exact(text, begun, at, rule)
                begun, rules = at + 1, set()
            elif accepts[state]:
                rules |= accepts[state]
        for rule in rules:
            found += self._exact(text, begun, len(text), rule)
        return self._in_code_points(text, sorted(found))

    def _exact(self, text: bytes, begun: int, end: int, rule: int) -> list[tuple[int, int, int]]:
        """A rule's leftmost, longest, separate matches in a stretch, less those that are too short."""
        found = []
        while begun < end:
            stop = _longest(self.each[rule], text, begun, end)
            if stop is None:
                begun += 1
                continue
            if _longest(self.long[rule], text, begun, stop) == stop:
                found.append((begun, stop, rule))
            begun = stop
        return found

    @staticmethod
    def _in_code_points(text: bytes, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        places, at, count = {}, 0, 0
        for place in sorted({x for start, end, _ in found for x in (start, end)}):
            count += len(text[at:place].decode("utf-8", "replace"))
            places[place], at = count, place
        return [(places[start], places[end], rule) for start, end, rule in found]


def _longest(dfa: Dfa, text: bytes, begun: int, end: int) -> int | None:
    """End of the longest match that begins at ``begun``."""
    state, last = 0, None
    for at in range(begun, end):
        state = dfa.rows[state][dfa.byte_class[text[at]]]
        if state < 0:
            break
        if dfa.accepts[state]:
            last = at + 1
    return last


def find_secrets(docs: DataFrame, *, text: str = "text", result: str = "secrets", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add an array column ``result`` of ``(kind, start, end)``, in code points, end exclusive.

    Spans come by start, then in the order of ``rules``; those of one rule never overlap, those of
    different rules may. A null or empty text has none. A column called ``result`` is replaced.
    """
    scanner = SecretScanner(rules)
    kinds = [r.kind for r in rules]

    def scan(texts: pa.Array) -> pa.Array:
        found = [[{"kind": kinds[rule], "start": start, "end": end} for start, end, rule in
                  sorted(scanner.spans(x.as_py() or b""), key=lambda s: (s[0], s[2]))] for x in texts.cast(pa.binary())]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.withColumn(result, F.arrow_udf(scan, "array<struct<kind: string, start: int, end: int>>")(text))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, places and a digest of the secrets in every document."""
    base = tuple(r.kind for r in RULES[:3])
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
                        F.sha2(listed(of(*base)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
