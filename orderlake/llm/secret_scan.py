"""Finding credentials in texts by known patterns and by learned formats.

Known patterns give a base of findings.  Their credentials then teach one
probabilistic automaton for each kind: all credentials form a prefix tree, and
states whose endings and next signs are statistically compatible are merged,
so that the automaton describes the format and not the examples.  Every other
word that could be a credential is scored by how likely the formats write it,
and joins the findings if it does as well as the known credentials do.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text_slices import add_from_text
from orderlake.session import cut_lineage

#: Named value after a telling name, access key, and hexadecimal string.
KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
SHORTEST_VALUE, SHORTEST_ACCESS = 12, 18
#: Kind of the findings that only the learned formats make.
LEARNED = "format"
#: Words of the signs that named credentials may hold; a full stop around them is the sentence's.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{10,}[A-Za-z0-9+/_=-]")
#: What full stops part in a word.
PIECE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")

SPANS = "array<struct<kind:string,begin:int,end:int,value:string>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))


def known_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, begin, end and credential of every known pattern's match, by begin and kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= SHORTEST_ACCESS]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


class FormatAutomaton:
    """A probabilistic automaton inferred from examples by merging states of their prefix tree.

    A state is ``[visits, endings, {sign: [passes, next state]}]``.  ``alpha`` is
    the error probability of the Hoeffding test that keeps two states apart.
    """

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self.slack = math.sqrt(0.5 * math.log(2 / alpha))
        self.states: list[list] = [[0, 0, {}]]
        examples = sorted(examples)
        for example in examples:
            at = 0
            self.states[at][0] += 1
            for sign in example:
                step = self.states[at][2].setdefault(sign, [0, len(self.states)])
                if step[1] == len(self.states):
                    self.states.append([0, 0, {}])
                step[0] += 1
                at = step[1]
                self.states[at][0] += 1
            self.states[at][1] += 1
        self._merge_states()
        scores = sorted(map(self.score, examples))
        #: What all but a twentieth of the examples reach.
        self.threshold = scores[len(scores) // 20] if scores else math.inf

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > self.slack * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            (n, ends_a, next_a), (m, ends_b, next_b) = (self.states[x] for x in pairs.pop())
            if self._differ(ends_a, n, ends_b, m):
                return False
            for sign in next_a.keys() | next_b.keys():
                step_a, step_b = next_a.get(sign), next_b.get(sign)
                if self._differ(step_a[0] if step_a else 0, n, step_b[0] if step_b else 0, m):
                    return False
                if step_a and step_b:
                    pairs.append((step_a[1], step_b[1]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        pairs = [(into, tree)]
        while pairs:
            into, tree = pairs.pop()
            state, (visits, endings, steps) = self.states[into], self.states[tree]
            state[0] += visits
            state[1] += endings
            for sign, (passes, target) in steps.items():
                if sign in state[2]:
                    state[2][sign][0] += passes
                    pairs.append((state[2][sign][1], target))
                else:
                    state[2][sign] = [passes, target]

    def _merge_states(self) -> None:
        """Keep a core of distinct states and merge each state at its edge into the first compatible one."""
        core = [0]
        while True:
            edge = [step for state in core for _, step in sorted(self.states[state][2].items()) if step[1] not in core]
            if not edge:
                return
            step = max(edge, key=lambda s: s[0])
            target = next((state for state in core if self._compatible(state, step[1])), None)
            if target is None:
                core.append(step[1])
            else:
                tree, step[1] = step[1], target
                self._fold(target, tree)

    def score(self, word: str) -> float:
        """Mean log-likelihood of a word's signs and its ending, in bits; unseen steps count as very rare."""
        at, total = 0, 0.0
        for sign in word:
            visits, _, steps = self.states[at]
            step = steps.get(sign)
            total += math.log2((step[0] if step else 0.01) / (visits + 1))
            at = step[1] if step else at
        return total / max(1, len(word))

    def accepts(self, word: str) -> bool:
        return self.score(word) >= self.threshold


def learn_formats(docs: DataFrame, text_col: str = "text", max_examples: int = 400) -> dict[str, FormatAutomaton]:
    """An automaton for each kind, from known credentials of all documents.

    At most ``max_examples`` distinct credentials of a kind are learned from,
    those with the smallest hashes, as a format needs few examples.
    """

    def known() -> Callable[[list[bytes]], pa.Array]:
        return lambda texts: pa.array([known_secrets(text.decode()) for text in texts], ARROW_SPANS)

    found = add_from_text(docs.select(text_col), text_col, "secrets", SPANS, known)
    found = found.select(F.explode("secrets").alias("secret")).select("secret.kind", "secret.value").distinct()
    found = cut_lineage(found)
    formats = {}
    for kind in KINDS:
        sample = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(max_examples).collect()
        if sample:
            formats[kind] = FormatAutomaton(row["value"] for row in sample)
    return formats


def find_secrets(text: str, formats: dict[str, FormatAutomaton]) -> list[tuple[str, int, int, str]]:
    """Known secrets of a text, and the words outside them that a learned format accepts, whole or else in pieces."""
    known = known_secrets(text)

    def accepted(word: re.Match[str]) -> bool:
        apart = not any(begin < word.end() and word.start() < end for _, begin, end, _ in known)
        return apart and any(automaton.accepts(word[0]) for automaton in formats.values())

    learned = []
    for word in CANDIDATE.finditer(text) if formats else ():
        if accepted(word):
            learned.append((LEARNED, *word.span(), word[0]))
        elif "." in word[0]:
            learned += [(LEARNED, *m.span(), m[0]) for m in PIECE.finditer(text, *word.span()) if accepted(m)]
    return sorted(known + learned, key=lambda x: (x[1], (*KINDS, LEARNED).index(x[0])))


def add_secrets(docs: DataFrame, formats: dict[str, FormatAutomaton], text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """Add ``out_col``: kind, begin, end (exclusive, in code points) and value of every secret.

    Null and empty texts have none.  Every row is kept, repeated ones too, and
    a column already called ``out_col`` is replaced.
    """

    def finder() -> Callable[[list[bytes]], pa.Array]:
        return lambda texts: pa.array([find_secrets(text.decode(), formats) for text in texts], ARROW_SPANS)

    return add_from_text(docs, text_col, out_col, SPANS, finder)


def mask_secrets(docs: DataFrame, formats: dict[str, FormatAutomaton], text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret of ``text_col`` by ``mask``, touching or overlapping ones by a single mask."""

    def masker() -> Callable[[list[bytes]], pa.Array]:
        def masked(texts: list[bytes]) -> pa.Array:
            return pa.array([_masked(text, find_secrets(text, formats), mask) for text in map(bytes.decode, texts)])

        return masked

    new = add_from_text(docs.withColumn("__null", F.col(text_col).isNull()), text_col, text_col, "string", masker)
    return new.withColumn(text_col, F.when(~F.col("__null"), F.col(text_col))).select(docs.columns)


def _masked(text: str, secrets: list[tuple[str, int, int, str]], mask: str) -> str:
    parts, done = [], 0
    for _, begin, end, _ in secrets:
        if begin > done or not parts:
            parts += [text[done:begin], mask]
        done = max(done, end)
    return "".join(parts) + text[done:]
