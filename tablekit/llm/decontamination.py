"""Finding benchmark items in documents, also when their numbers, names or units were changed.

Texts are reduced to templates: numbers, names and units become typed placeholders. Runs of five
template tokens of documents are joined with those of the benchmark by hash. For every alignment of a
document with an item, the values behind the placeholders must be consistent: what stands for one value of
the item is the same everywhere. A document holds an item if consistent alignments cover most of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.joins import bounded_broadcast

WINDOW = 5
_TOKEN = re.compile(r"\d[\d.,:/]*\d|\w+|[.!?\n]")
_NUMBER, _UNIT, _NAME = (np.uint64(xxhash.xxh64_intdigest(kind)) for kind in ("<number>", "<unit>", "<name>"))
_END, _DIGITS, _MEASURE, _CAPITAL, _COMMON = 1, 2, 4, 8, 16
_ROWS = 1 << 18
_ENDS = frozenset(".!?\n")
_NO_WINDOWS = pd.DataFrame({"id": [0], "at": [0], "hash": [0], "slots": [""], "form": [0]}).head(0)
_MARKS = 1 << 23  # bits in the table of benchmark hashes, which is 1 MB whatever the benchmark's size

#: Units of measure that may follow a number, in lower case.
UNITS = frozenset(
    """mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons tonne tonnes
    pound pounds ounce ounces ml l liter liters litre litres second seconds minute minutes hour hours day days week weeks
    month months year years dollar dollars euro euros cent cents percent degree degrees""".split()
)

#: Words that often start a sentence and are no names, in lower case.
STARTERS = frozenset(
    """a an the this that these those i you he she it we they my your his her its our their there here what which who whom
    whose when where why how if then so but and or not no for in on at by from to of with without after before during while
    since until as because although each every all some any both many most is are was were do does did has have had can
    could should would let find calculate compute determine solve evaluate simplify prove show write given suppose assume
    consider question answer one two three four five six seven eight nine ten
    el la los las un una qué que cuál cuántos cuántas cómo dónde cuándo quién si en
    le les une des quel quelle quels quelles combien comment où quand qui pourquoi dans
    der die das ein eine welche welcher welches was wie wer wo wann warum wenn wieviel""".split()
)


class _Vocabulary:
    """Gives every token a number, under which its hash and its classes are kept as arrays."""

    def __init__(self) -> None:
        self.numbers: dict[str, int] = {}
        self.hashes, self.classes = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.uint8)

    def learn(self, tokens: list[str]) -> np.ndarray:
        """The numbers of the tokens; new ones get the next numbers."""
        fresh = [t for t in set(tokens) if t not in self.numbers]
        self.numbers.update(zip(fresh, range(len(self.numbers), len(self.numbers) + len(fresh)), strict=True))
        lowered = [t.lower() for t in fresh]
        hashes = np.array([xxhash.xxh64_intdigest(t) for t in lowered], dtype=np.uint64)
        classes = [
            _END * (token in _ENDS)
            | _DIGITS * token[0].isdecimal()
            | _MEASURE * (lower in UNITS)
            | _CAPITAL * (lower != token and not token.isupper())
            | _COMMON * (lower in STARTERS)
            for token, lower in zip(fresh, lowered, strict=True)
        ]
        self.hashes = np.concatenate([self.hashes, hashes])
        self.classes = np.concatenate([self.classes, np.array(classes, dtype=np.uint8)])
        return np.fromiter(map(self.numbers.__getitem__, tokens), dtype=np.int64, count=len(tokens))


def template(tokens: list[str], vocabulary: _Vocabulary) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The places of the words among the tokens, their hashes, and two readings: hashes of a template, and what it replaced.

    Numbers, units after a number, and names are replaced. In the first reading, a name is a capitalised word
    that does not start a sentence or line. In the second, it is any capitalised word but the ``STARTERS``,
    so that names are found at the start of sentences too, and a text reads the same behind a colon or
    quote. Words wholly in capitals are no names. Case does not matter for plain words.
    """
    numbers = vocabulary.learn(tokens)
    hashes, classes = vocabulary.hashes[numbers], vocabulary.classes[numbers]
    before = np.concatenate([[_END], classes[:-1]]) if len(tokens) else classes
    number = (classes & _DIGITS) > 0
    unit = ((classes & _MEASURE) > 0) & ((before & _DIGITS) > 0)
    capital = ((classes & _CAPITAL) > 0) & ~unit
    kept = np.flatnonzero((classes & _END) == 0)
    readings = []
    for name in (capital & ((before & _END) == 0), capital & ((classes & _COMMON) == 0)):
        codes = hashes.copy()
        codes[name], codes[unit], codes[number] = _NAME, _UNIT, _NUMBER
        readings.append((codes[kept], (number | unit | name)[kept]))
    return kept, hashes[kept], readings


def _marks(windows: DataFrame) -> np.ndarray:
    """A table of ``_MARKS`` bits in which the last digits of every hash are marked."""
    word, bits = F.expr(f"(hash & {_MARKS - 1}) div 64").alias("word"), F.expr("bit_or(shiftleft(1L, cast(hash & 63 as int)))").alias("bits")
    marks = np.zeros(_MARKS // 64, dtype=np.int64)
    for row in windows.groupBy(word).agg(bits).collect():
        marks[row["word"]] = row["bits"]
    return marks.view(np.uint64)


def _marked(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    return (marks[(hashes & np.uint64(_MARKS - 1)) >> np.uint64(6)] >> (hashes & np.uint64(63))) & np.uint64(1) > 0


def _runs(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """A hash of every run of ``WINDOW`` values."""
    count = len(values) - WINDOW + 1
    hashes = values[:count] * factors[0]
    for k in range(1, WINDOW):
        hashes += values[k : k + count] * factors[k]
    return hashes


def _windows_of(keys: list[int], tokens: list[str], ends: list[int], vocabulary: _Vocabulary, marks: np.ndarray | None) -> pd.DataFrame:
    """Windows of several texts, whose tokens follow one another and end at ``ends``.

    Without ``marks``, every form has all its windows. With them, every run of words is looked up once as it
    stands, and in the readings only where they replace something, or something else than the one before.
    """
    places, plain, readings = template(tokens, vocabulary)
    if len(places) < WINDOW:
        return _NO_WINDOWS
    owner = np.searchsorted(ends, places, side="right")
    first = np.searchsorted(owner, np.arange(len(ends)))
    inside = owner[: 1 - WINDOW] == owner[WINDOW - 1 :]
    factors = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(WINDOW)], dtype=np.uint64)
    found, seen = [], None
    for form, (codes, replaced) in enumerate([(plain, np.zeros(len(plain), dtype=bool)), *readings]):
        hashes = _runs(codes, factors)
        at = np.flatnonzero(inside if marks is None or seen is None else inside & (hashes != seen))
        at = at if marks is None else at[_marked(hashes[at], marks)]
        amount = sum(replaced[at + k].astype(np.uint8) for k in range(WINDOW))
        at = at[amount <= WINDOW - 2]
        slots = ["\t".join(tokens[places[k]].lower() for k in range(n, n + WINDOW) if replaced[k]) for n in at]
        found.append((at, hashes[at], np.array(slots, dtype=object), np.full(len(at), form)))
        seen = hashes
    at, hashes, slots, forms = (np.concatenate(parts) for parts in zip(*found, strict=True))
    return pd.DataFrame({"id": np.array(keys)[owner[at]], "at": at - first[owner[at]], "hash": hashes.view(np.int64), "slots": slots, "form": forms})


def _windows(batches: Iterator[pd.DataFrame], marks: np.ndarray | None) -> Iterator[pd.DataFrame]:
    vocabulary = _Vocabulary()
    for batch in batches:
        keys, tokens, ends = [], [], []
        for last, (key, text) in enumerate(batch.itertuples(index=False), 1 - len(batch)):
            keys.append(key)
            tokens += _TOKEN.findall(text or "")
            tokens.append("\n")  # the next text starts a line
            ends.append(len(tokens))
            if len(tokens) >= _ROWS or not last:
                yield _windows_of(keys, tokens, ends, vocabulary, marks)
                keys, tokens, ends = [], [], []
                if len(vocabulary.numbers) > 4 * _ROWS:
                    vocabulary = _Vocabulary()


def template_windows(texts: DataFrame, id_column: str, text_column: str, marks: np.ndarray | None = None) -> DataFrame:
    """Runs of ``WINDOW`` words: ``id``, ``at``, ``hash``, ``slots`` (replaced values, tab-separated) and ``form``.

    In form 0 words stand as they are, so that exact copies of texts made mostly of numbers and names are
    found; forms 1 and 2 are the readings of ``template``, without runs of fewer than two plain words, which say too
    little. With ``marks``, runs that these rule out are left out, and equal runs come once, in any form.
    """
    pairs = texts.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), text_column)
    return pairs.mapInPandas(partial(_windows, marks=marks), "id long, at int, hash long, slots string, form int")


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    covered: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Documents that hold benchmark items: id, item id and ``coverage`` (share of the item's windows).

    NULL texts, NULL ids and texts under five words match nothing, on either side. Rows that share an id
    count as one text. Names cannot be told in texts wholly in capitals or small letters, so each item is also
    looked for in small letters. Of this and the other forms of an item, the one covered best counts.
    """
    named = template_windows(benchmark, item_column, item_text_column)
    lowered = benchmark.withColumn(item_text_column, F.lower(item_text_column))
    small = template_windows(lowered, item_column, item_text_column).where("form = 1").withColumn("form", F.lit(-1))
    known = bounded_broadcast(
        named.unionByName(small).select(F.col("id").alias("item"), "form", F.col("at").alias("item_at"), "hash", F.col("slots").alias("item_slots"))
    )
    sizes = known.groupBy("item", "form").agg(F.count_distinct("item_at").alias("windows"))
    split = lambda slots: F.split(F.coalesce(slots, F.lit("")), "\t")
    aligned = (
        template_windows(docs, id_column, text_column, _marks(known))
        .drop("form")
        .join(known, "hash")
        .groupBy("id", "item", "form", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(
            F.collect_set("item_at").alias("found"),
            F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(split(F.col("item_slots")).alias("item"), split(F.col("slots")).alias("doc"))))).alias("pairs"),
        )
    )
    consistent = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["item"])))
    return (
        aligned.where(consistent)
        .groupBy("id", "item", "form")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"))
        .join(sizes, ["item", "form"])
        .groupBy(F.col("id").alias(id_column), F.col("item").alias(item_column))
        .agg(F.max(F.col("found") / F.col("windows")).alias("coverage"))
        .where(F.col("coverage") >= covered)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, covered: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows without an id are kept."""
    found = find_benchmark_items(docs, benchmark, covered, id_column, text_column)
    return docs.join(bounded_broadcast(found.select(id_column).distinct()), id_column, "left_anti")
