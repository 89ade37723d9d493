"""Secret scanning with a trigram index.

Every rule is a regular expression. From its syntax tree follows which letter triples a text must
hold for the rule to match at all, as a Boolean query. Each batch of texts that a task receives is
one segment of an inverted index: it lists, per trigram that some rule asks for, the texts holding it.
Intersecting these lists leaves few candidates, on which the regular expression itself then runs.
Rules without a mandatory trigram, such as a run of hexadecimal digits, run on every text. Segments
need no shuffle, and a lost executor only costs the segments it was working on.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A query: all of these clauses must hold. A clause holds if all trigrams of one of its sets occur.
Query = list[frozenset[frozenset[bytes]]]

_MOST_STRINGS = 100


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds a secret if its group ``part`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 1
    part: int = 0

    def spans(self, text: str) -> Iterable[tuple[int, int]]:
        """Start and end of the leftmost non-overlapping matches that are long enough."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.part) - match.start(self.part) >= self.least:
                yield match.span()


# Forms of credentials as their issuers document them; the first three kinds are general.
RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]+", 16),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    SecretRule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


def _strings(node: tuple) -> set[str] | None:
    """All strings that a part of a pattern can match, if they are few."""
    op, value = str(node[0]), node[1]
    if op == "LITERAL":
        return {chr(value)}
    if op == "IN" and all(str(o) == "LITERAL" for o, _ in value):
        return {chr(v) for _, v in value}
    if op == "SUBPATTERN":
        return _sequences(value[-1])
    if op == "BRANCH":
        options = [_sequences(branch) for branch in value[1]]
        return None if None in options else set().union(*options)
    if op == "MAX_REPEAT" and value[1] <= 2:
        inner = _sequences(value[2])
        return None if inner is None else {"".join(p) for n in range(value[0], value[1] + 1) for p in product(inner, repeat=n)}
    return None


def _sequences(nodes: Iterable[tuple]) -> set[str] | None:
    found = {""}
    for node in nodes:
        strings = _strings(node)
        if strings is None or len(found) * len(strings) > _MOST_STRINGS:
            return None
        found = {a + b for a in found for b in strings}
    return found


def _clause(strings: set[str]) -> Query:
    """One of the strings occurs: their trigrams, unless one is too short to have any."""
    texts = [s.encode().lower() for s in strings]
    if min(map(len, texts)) < 3:
        return []
    sets = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts}
    return [frozenset(s for s in sets if not any(other < s for other in sets))]


def _query(nodes: Iterable[tuple]) -> Query:
    query, run = [], {""}
    for node in nodes:
        strings = _strings(node)
        if strings is not None and len(run) * len(strings) <= _MOST_STRINGS:
            run = {a + b for a in run for b in strings}
            continue
        query += _clause(run)
        run = {""}
        op, value = str(node[0]), node[1]
        if op == "SUBPATTERN":
            query += _query(value[-1])
        elif op == "MAX_REPEAT" and value[0] > 0:
            query += _query(value[2])
    return query + _clause(run)


def trigram_query(pattern: str) -> Query:
    """Lower-cased trigrams that every match of a pattern must hold; empty if there are none."""
    return _query(re._parser.parse(pattern))


class _Segment:
    """Inverted index of a batch of texts over the trigrams that the rules ask for."""

    def __init__(self, texts: list[str], grams: list[bytes]):
        number = np.zeros(1 << 24, dtype=np.uint16)
        for i, gram in enumerate(grams):
            number[int.from_bytes(gram, "big")] = i + 1
        holds = np.zeros((len(texts), len(grams) + 1), dtype=bool)
        for row, text in enumerate(texts):
            data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8).astype(np.uint32)
            if len(data) > 2:
                holds[row, number[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]] = True
        self.size = len(texts)
        self.postings = {gram: np.flatnonzero(holds[:, i + 1]) for i, gram in enumerate(grams)}

    def candidates(self, query: Query) -> np.ndarray:
        rows = np.arange(self.size)
        for clause in query:
            hits = []
            for grams in clause:
                both = rows
                for gram in grams:
                    both = np.intersect1d(both, self.postings[gram], assume_unique=True)
                hits.append(both)
            rows = np.unique(np.concatenate(hits))
        return rows


def find_secrets(docs: DataFrame, rules: Iterable[SecretRule] = RULES, text_column: str = "text") -> DataFrame:
    """Add ``secrets`` to every row: array of (kind, start, end), by start and then in order of the rules.

    Positions count code points and ends are exclusive. NULL and empty texts have no secrets. All other
    columns stay; one named ``secrets`` is replaced.
    """
    rules = list(rules)
    queries = [trigram_query(r.pattern) for r in rules]
    grams = sorted({g for q in queries for clause in q for grams in clause for g in grams})

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(column: pd.Series) -> pd.Series:
        texts = [t or "" for t in column]
        segment = _Segment(texts, grams)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
            for row in segment.candidates(query):
                found[row] += [(start, order, end) for start, end in rule.spans(texts[row])]
        return pd.Series([[{"kind": rules[o].kind, "start": s, "end": e} for s, o, e in sorted(spans)] for spans in found], dtype=object)

    return docs.withColumn("secrets", scan(F.col(text_column)))
