"""Finding secrets in texts: fixed patterns, and formats learned from what they find."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotframe.llm.automata import Automaton, infer_automaton
from spotframe.llm.rows import bounded_sample

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

#: The kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "learned")
SPANS = "array<struct<kind:string,start:int,end:int>>"

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[tuple[Span, str]]:
    """Spans ``(start, kind index, end)`` of the fixed patterns, each with its credential."""
    found = []
    lowered = text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        found += [((m.start(), 0, m.end()), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [((m.start(), 1, m.end()), m[0]) for m in ACCESS.finditer(text)]
    found += [((m.start(), 2, m.end()), m[0]) for m in HEX.finditer(text)]
    return found


def candidates(text: str, taken: list[tuple[Span, str]]) -> Iterator[tuple[int, int, str]]:
    """Long runs of key characters that hold a digit and touch no span in ``taken``."""
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        if any(map(str.isdigit, match[0])) and all(end <= a or b <= start for (a, _, b), _ in taken):
            yield start, end, match[0]


@dataclass
class SecretFormats:
    """Automata of known credentials, one per kind, and one of ordinary strings."""

    known: list[Automaton]
    ordinary: Automaton
    margin: float

    def matches(self, candidate: str) -> bool:
        """Whether a credential format explains the string far better than ordinary text does."""
        usual = self.ordinary.log_likelihood(candidate)
        return any(format.log_likelihood(candidate) > usual + self.margin for format in self.known)


def fit_formats(
    docs: DataFrame, key: str = "doc_id", text: str = "text",
    max_documents: int = 50_000, max_examples: int = 2000, max_length: int = 256,
    margin: float = 8.0,
) -> SecretFormats | None:
    """Infer credential formats from the spans that the fixed patterns label.

    Reads at most about ``max_documents`` whole texts and learns from at most
    ``max_examples`` distinct strings of each kind, none longer than
    ``max_length``.  Without any labelled credential there is no model.
    """

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for value in batch["text"]:
                spans = pattern_spans(value)
                found += [(KINDS[kind], credential) for (_, kind, _), credential in spans]
                found += [("ordinary", candidate) for _, _, candidate in candidates(value, spans)]
            yield pd.DataFrame(found, columns=["kind", "example"])

    texts = bounded_sample(docs, key, max_documents).select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    labelled = texts.mapInPandas(label, "kind string, example string").where(F.length("example") <= max_length).distinct()
    # Spark ranks within each task first, so few examples are shuffled.
    order = Window.partitionBy("kind").orderBy(F.xxhash64("example"), "example")
    drawn = labelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max_examples)
    examples: dict[str, list[str]] = {}
    for row in drawn.orderBy("kind", "rank").collect():
        examples.setdefault(row["kind"], []).append(row["example"])
    ordinary = infer_automaton(examples.pop("ordinary", ["0"]))
    return SecretFormats([infer_automaton(examples[kind]) for kind in sorted(examples)], ordinary, margin) if examples else None


def find_secrets(docs: DataFrame, formats: SecretFormats | None, text: str = "text") -> DataFrame:
    """Add ``secrets``: all secret spans of the whole text, ordered by start, then kind.

    ``assign``, ``access`` and ``hex`` spans come from fixed patterns and never
    overlap within a kind.  ``learned`` spans are other strings whose format
    likelihood is that of a credential.  Offsets are code points and ends are
    exclusive.  Null texts have no spans.  A column named ``secrets`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_spans(value, shared.value) for value in batch.fillna("")], dtype="object")

    return docs.withColumn("secrets", spans.asNondeterministic()(F.col(text)))


def _spans(text: str, formats: SecretFormats | None) -> list[dict[str, object]]:
    fixed = pattern_spans(text)
    found = [span for span, _ in fixed]
    if formats:
        found += [(start, 3, end) for start, end, value in candidates(text, fixed) if formats.matches(value)]
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found)]


def redact_secrets(docs: DataFrame, formats: SecretFormats | None, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret span of ``text`` by ``mark``; overlapping spans become one mark."""
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    def clean(value: str | None) -> str | None:
        if value is None:
            return None
        parts, at = [], 0
        for span in _spans(value, shared.value):
            if span["start"] >= at:
                parts += value[at : span["start"]], mark
            at = max(at, span["end"])
        return "".join([*parts, value[at:]])

    @F.pandas_udf("string")
    def cleaned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([clean(None if pd.isna(value) else value) for value in batch], dtype="object")

    return docs.withColumn(text, cleaned(F.col(text)))
