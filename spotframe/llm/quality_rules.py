"""Quality rules as a ledger of failure bits, with policies applied afterwards."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"

#: Each rule's failing condition over the measurements.  A rule's bit is its
#: place in this list, so rules are only ever added at the end.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 20,
    "repeated_windows": lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
    "many_symbols": lambda: 10 * F.col("n_symbols") > 3 * F.col("n_words"),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") > F.col("n_lines"),
    "short_words": lambda: F.col("word_chars") < 2 * F.col("n_words"),
    "long_words": lambda: F.col("word_chars") > 20 * F.col("n_words"),
    "shouting": lambda: 2 * F.col("n_upper") > F.col("word_chars"),
    "stuttering": lambda: 2 * F.col("n_same_words") > F.col("n_words"),
}

#: Named versions: the rules that drop a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "long_words", "shouting", "stuttering"),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_same_words")


def repeated_window_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of ``size`` words that the text holds twice or more.

    Windows are numbered by doubling: equal pairs of numbers of half windows
    get one number, so equality is exact without keeping the windows' text.
    """
    if len(words) <= size:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
    width = 1
    while width < size:
        pairs = ids[:-width] * (int(ids.max()) + 1) + ids[width:]
        distinct, ids = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(ids):
            return 0
        width *= 2
    repeated = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure_text(text: str) -> tuple[int, ...]:
    """The measurements of one whole text, in the order of ``MEASURES``."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(text) - len(text.translate(_NO_UPPER)) if text.isascii() else sum(map(str.isupper, text)),
        sum(map(eq, words, words[1:])),
    )


_NO_UPPER = {code: None for code in range(ord("A"), ord("Z") + 1)}


def rule_ledger(docs: DataFrame, text: str = "text", rules: Mapping[str, Callable[[], Column]] = RULES) -> DataFrame:
    """Measure every text once and record which rules it fails.

    Adds the columns of ``MEASURES`` and ``failed``, a long whose bit ``i`` is
    set when rule ``i`` fails.  Input columns of these names are replaced.
    Null texts are measured as empty ones, which fail ``few_words``.  Words are separated by ASCII white
    space; ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """

    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([measure_text(t) for t in batch.fillna("")], columns=MEASURES, dtype="int64")

    measured = docs.withColumn("failed", measure.asNondeterministic()(F.col(text)))
    measured = measured.withColumns({name: F.col(f"failed.{name}") for name in MEASURES})
    bits = [F.when(rule(), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(rules.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def policy_mask(policy: str, rules: Mapping[str, object] = RULES) -> int:
    return sum(1 << list(rules).index(name) for name in POLICIES[policy])


def passes(policy: str, failed: Column | None = None) -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    failed = F.col("failed") if failed is None else failed
    return failed.bitwiseAND(F.lit(policy_mask(policy))) == 0


def policy_ablation(ledger: DataFrame, policy: str, rules: Mapping[str, object] = RULES) -> DataFrame:
    """Per rule of ``policy``: rows that fail it, and rows kept again without it.

    One aggregation over the ledger's bits; no text is measured again.
    """
    mask, names = policy_mask(policy, rules), list(rules)
    failing = F.col("failed").bitwiseAND(F.lit(mask))
    counts = [
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(failing.bitwiseAND(F.lit(1 << names.index(name))) != 0).alias("n_failed"),
            F.count_if(failing == 1 << names.index(name)).alias("n_failed_alone"),
        )
        for name in POLICIES[policy]
    ]
    return ledger.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
