"""Quality rules: learned decision lists over text statistics.

:func:`text_statistics` measures a text. :func:`learn_rules` grows an ordered list of
rules from labelled statistics by sequential covering: each rule is a conjunction of
thresholds, grown on two thirds of the rows still uncovered, pruned on the other third,
and kept only while it is precise there. :func:`rule_expression` turns the list into one
ordered Spark conditional expression, so a rule can be read and applied anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm import words
from starling.llm.staging import free_name

#: Counts of one text, as fields of the struct that text_statistics returns.
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_punctuation",
    "n_digits",
)
SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b"!\"'(),-./:;?@[\\]^_`{}~+="
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Most labelled rows whose statistics are brought to one place to learn the rules.
TRAINING_ROWS = 20_000


def _table(values: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(values)] = True
    return out


_IS_SYMBOL, _IS_PUNCTUATION = _table(SYMBOLS), _table(PUNCTUATION)
_IS_UPPER, _IS_DIGIT = _table(bytes(range(65, 91))), _table(bytes(range(48, 58)))


def _repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: is it found more than once in its text, and is it a later copy?"""
    order = np.lexsort((keys, owner))
    k, o = keys[order], owner[order]
    same = (k[1:] == k[:-1]) & (o[1:] == o[:-1])
    later, any_ = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def _measure(column: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = words.buffers(column)
    n = len(bounds) - 1
    starts, ends = words.word_spans(data, bounds)
    at = words.per_text(starts, bounds)

    def within(flags: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[bounds])

    hashes = words.spans_of(data, starts, ends)
    owner = np.repeat(np.arange(n), np.diff(at))
    m = len(hashes) - WINDOW_WORDS + 1
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    if m > 0:
        windows = reduce(words.pair, (hashes[i : i + m] for i in range(WINDOW_WORDS)))
        whole = np.flatnonzero(owner[:m] == owner[WINDOW_WORDS - 1 :])
        again, _ = _repeated(windows[whole], owner[whole])
        found = whole[again]
        np.add.at(covered, found, 1)
        np.add.at(covered, found + WINDOW_WORDS, -1)
    repeat_total = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])

    cut = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, bounds]))
    line_start, line_end = cut[:-1], cut[1:].copy()
    line_end -= data[line_end - 1] == 10 if len(line_end) else 0
    full = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[full], line_end[full]
    line_owner = np.searchsorted(bounds, line_start, side="right") - 1
    _, later = _repeated(words.spans_of(data, line_start, line_end), line_owner)

    return {
        "n_words": np.diff(at),
        "word_chars": within(~words.SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": within(_IS_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_owner[later], minlength=n),
        "n_repeat_words": np.diff(repeat_total[at]),
        "n_lines": np.bincount(line_owner, minlength=n),
        "n_upper": within(_IS_UPPER[data]),
        "n_punctuation": within(_IS_PUNCTUATION[data]),
        "n_digits": within(_IS_DIGIT[data]),
    }


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def text_statistics(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Counts of a whole text; a NULL text counts as empty.

    ``n_words`` words, ``word_chars`` characters in them, ``n_symbols`` characters of
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line,
    ``n_repeat_words`` words inside five-word windows that occur more than once.
    """
    for column in texts:
        parts = [_measure(column.slice(a, b - a)) for a, b in words.cuts(column)]
        made = [np.concatenate([p[c] for p in parts] or [[]]).astype(np.int64) for c in COUNTS]
        yield pa.StructArray.from_arrays([pa.array(x) for x in made], names=list(COUNTS))


def measures(stats: Column) -> dict[str, Column]:
    """The size-free figures that rules may test, from a struct of text statistics."""
    s = stats.getField
    characters, n_words = s("word_chars") + F.lit(1), s("n_words") + F.lit(1)
    return {
        "symbol_share": s("n_symbols") / characters,
        "duplicate_line_share": s("n_dup_lines") / (s("n_lines") + F.lit(1)),
        "repeated_word_share": s("n_repeat_words") / n_words,
        "upper_share": s("n_upper") / characters,
        "punctuation_share": s("n_punctuation") / characters,
        "digit_share": s("n_digits") / characters,
        "word_length": s("word_chars") / n_words,
        "words_per_line": n_words / (s("n_lines") + F.lit(1)),
        "words": s("n_words").cast("double"),
    }


def base_failed(stats: Column) -> Column:
    """Too few words, or too large a share of them in repeated windows."""
    n, again = stats.getField("n_words"), stats.getField("n_repeat_words")
    return (n < MIN_WORDS) | (100 * again > MAX_REPEAT_PERCENT * n)


@dataclass(frozen=True)
class Test:
    """One threshold: ``measure >= value`` or, if not ``above``, ``measure < value``."""

    measure: str
    above: bool
    value: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        return x >= self.value if self.above else x < self.value


Rule = tuple[Test, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, (t.holds(table[t.measure][rows]) for t in rule), np.ones(len(rows), dtype=bool))


def _grow(table: dict[str, np.ndarray], low: np.ndarray, rows: np.ndarray, max_tests: int) -> Rule:
    """Add the threshold of the greatest information gain until only low-quality rows are covered."""
    rule: Rule = ()
    while len(rule) < max_tests and len(rows) and not low[rows].all():
        share = np.log2(max(low[rows].mean(), 1e-9))
        best, gain = None, 0.0
        for name, values in table.items():
            x = values[rows]
            for value in np.unique(np.quantile(x, np.linspace(0.01, 0.99, 50))):
                for above in (True, False):
                    hit = x >= value if above else x < value
                    good = int(low[rows][hit].sum())
                    if good and (g := good * (np.log2(good / hit.sum()) - share)) > gain:
                        best, gain = Test(name, above, float(value)), g
        if best is None:
            break
        rule += (best,)
        rows = rows[best.holds(table[best.measure][rows])]
    return rule


def learn_rules(
    table: dict[str, np.ndarray], low_quality: np.ndarray, min_precision: float = 0.9, max_rules: int = 12, max_tests: int = 4, min_support: int = 8
) -> list[Rule]:
    """Ordered rules that find low-quality rows; none when the labels hold only one class."""
    rng = np.random.default_rng(7)
    rules: list[Rule] = []
    left = rng.permutation(len(low_quality))
    while len(rules) < max_rules and low_quality[left].sum() >= min_support:
        cut = 2 * len(left) // 3
        grown = _grow(table, low_quality, left[:cut], max_tests)
        held = left[cut:]

        def worth(rule: Rule) -> float:
            hit = low_quality[held][_covers(rule, table, held)]
            return (2 * hit.sum() - len(hit)) / (len(hit) + 1)

        while len(grown) > 1 and worth(grown[:-1]) >= worth(grown):
            grown = grown[:-1]
        hit = _covers(grown, table, left)
        if not grown or low_quality[left][hit].sum() < min_support or low_quality[left][hit].mean() < min_precision:
            break
        rules.append(grown)
        left = left[~hit]
    return rules


def rule_expression(rules: list[Rule], figures: dict[str, Column]) -> Column:
    """Number (from 1) of the first rule that a text meets, or 0: one ordered CASE expression."""
    out = None
    for number, rule in enumerate(rules, 1):
        tests = [figures[t.measure] >= t.value if t.above else figures[t.measure] < t.value for t in rule]
        met = reduce(Column.__and__, tests)
        out = F.when(met, number) if out is None else out.when(met, number)
    return F.lit(0) if out is None else out.otherwise(0)


def fit_rules(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn rules from the texts that ``labels`` marks with ``quality`` 0 (low) or 1.

    At most ``training_rows`` labelled rows are used, those whose hashed ids are smallest;
    rows without a label are ignored. Only their statistics leave the executors.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(training_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    figures = measures(F.col("stats"))
    seen = (
        rows.select("quality", "doc_id", text_statistics("text").alias("stats"))
        .where(~base_failed(F.col("stats")))
        .select("doc_id", "quality", *[c.alias(n) for n, c in figures.items()])
        .toPandas()
        .sort_values(["doc_id", "quality"])
    )
    return learn_rules({n: seen[n].to_numpy(float) for n in figures}, (seen["quality"] == 0).to_numpy())


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with three more columns: ``stats``, ``rule`` (first rule met, or 0) and ``kept``.

    A text that fails the base limits is never kept. New columns take a free name when
    ``docs`` already has one; they are always the last three.
    """
    stats, rule, kept = (free_name(docs, n) for n in ("stats", "rule", "kept"))
    measured = docs.withColumn(stats, text_statistics("text"))
    judged = measured.withColumn(rule, rule_expression(rules, measures(F.col(stats))))
    return judged.withColumn(kept, ~base_failed(F.col(stats)) & (F.col(rule) == 0))
