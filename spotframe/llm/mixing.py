"""Mixing documents to target domain weights when domains are only known as probabilities."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotframe.llm.rows import bounded_sample, cut_lineage

LOG = logging.getLogger(__name__)

TERM = re.compile(r"[^\W\d_]+|[^\w\s]+")
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters, which are written without spaces.
UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
BY_CHARACTER = re.compile(f"[{UNSPACED}]")
NUMBER = re.compile(r"[\d_]+")
TOKEN = re.compile(rf"[{UNSPACED}]|[^\W\d_{UNSPACED}]+|[\d_]+|[^\w\s{UNSPACED}]+")


def count_tokens(text: str, terms: list[str]) -> int:
    """Words, numbers and runs of marks in a text with these terms; unspaced scripts count by character."""
    if not text.isascii() and BY_CHARACTER.search(text):
        return len(TOKEN.findall(text))
    return len(terms) + len(NUMBER.findall(text))


@dataclass
class DomainModel:
    """A logistic regression over the presence of terms, reduced to the terms that matter."""

    domains: list[str]
    intercepts: np.ndarray
    weights: dict[str, np.ndarray]

    def posteriors(self, present: set[str]) -> np.ndarray:
        """Each domain's probability for a text that holds these terms."""
        odds = sum((self.weights[term] for term in self.weights.keys() & present), self.intercepts)
        odds = np.exp(odds - odds.max())
        return odds / odds.sum()


def fit_domains(
    docs: DataFrame, labels: DataFrame, domain: str, key: str = "doc_id", text: str = "text",
    max_labels: int = 20_000, max_terms: int = 1 << 14, penalty: float = 0.001,
) -> DomainModel | None:
    """Learn the domains named in the table ``labels`` from at most about ``max_labels`` documents.

    Terms are words and runs of marks found in at least three of them, the
    ``max_terms`` most frequent ones.  A lasso penalty keeps the few that tell
    domains apart.  Null domains are ignored; without labels there is no model.
    """
    drawn = bounded_sample(labels.where(F.col(domain).isNotNull()), key, max_labels)
    drawn = drawn.select(F.col(key).alias("_key"), F.col(domain).alias("domain"))

    @F.pandas_udf("array<string>")
    def terms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([sorted(set(TERM.findall(value))) for value in batch.fillna("")], dtype="object")

    # At most max_labels rows are broadcast, so the documents stay where they are.
    texts = docs.select(F.col(key).alias("_doc"), F.col(text).alias("_text"))
    rows = texts.join(F.broadcast(drawn), F.col("_doc") == F.col("_key")).select("domain", terms("_text").alias("terms"))
    rows = rows.persist()
    domains = [row["domain"] for row in rows.select("domain").distinct().orderBy("domain").collect()]
    if len(domains) < 2:
        rows.unpersist()
        return DomainModel(domains, np.zeros(1), {}) if domains else None
    counter = CountVectorizer(inputCol="terms", outputCol="present", vocabSize=max_terms, minDF=3.0, binary=True).fit(rows)
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    counted = counter.transform(rows).select(number.cast("double").alias("number"), "present").coalesce(8).persist()
    fitted = LogisticRegression(
        labelCol="number", featuresCol="present", family="multinomial", elasticNetParam=1.0, regParam=penalty, maxIter=40
    ).fit(counted)
    counted.unpersist()
    rows.unpersist()
    weights = fitted.coefficientMatrix.toArray().T
    found = {term: row for term, row in zip(counter.vocabulary, weights) if row.any()}
    return DomainModel(domains, fitted.interceptVector.toArray(), found)


def add_domains(docs: DataFrame, model: DomainModel, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (of the whole text, numbers included) and ``domains``, the posterior of each domain.

    Null and empty texts have no token.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("n_tokens long, domains array<double>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.fillna("")
            found = [(count_tokens(t, terms), shared.value.posteriors(set(terms))) for t, terms in zip(texts, map(TERM.findall, texts))]
            yield pd.DataFrame(found, columns=["n_tokens", "domains"])

    judged = docs.withColumn("domains", judge.asNondeterministic()(F.col(text)))
    return judged.withColumns({"n_tokens": F.col("domains.n_tokens"), "domains": F.col("domains.domains")})


@dataclass
class Mixture:
    """The gradient steps that lead from equal rates to the fitted ones.

    A document's rate depends only on its posteriors and on these steps, so
    rates are never stored between rounds and cost no join.  ``scale`` holds
    each domain's step length, and a step comes with the momentum after it.
    ``unmet`` gives the expected and the wanted tokens of each domain whose
    target is missed.
    """

    start: float
    scale: np.ndarray
    steps: list[tuple[np.ndarray, float]]
    expected: np.ndarray
    unmet: dict[str, tuple[float, float]] = field(default_factory=dict)

    def rates(self, domains: np.ndarray) -> np.ndarray:
        """Each document's rate."""
        return self.walk(domains)[0]

    def walk(self, domains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each document's rate, and the point from which the next gradient is taken."""
        rates = point = np.full(len(domains), self.start)
        lengths = domains @ self.scale
        for step, momentum in self.steps:
            last, rates = rates, np.maximum(point - lengths * (domains @ step), 0)
            point = rates + momentum * (rates - last)
        return rates, point


def fit_mixture(
    judged: DataFrame, domains: Sequence[str], targets: Mapping[str, float], total_tokens: float | None = None,
    tolerance: float = 1e-3, patience: int = 20, whole: str | None = None,
) -> Mixture:
    """Nonnegative document rates whose expected tokens per domain come closest to the targets.

    ``judged`` has ``n_tokens`` and ``domains``; ``targets`` gives each domain's
    share of ``total_tokens`` (by default all tokens there are).  The total is
    raised where the domain ``whole`` has more tokens than its share, so that
    none of its documents needs to be left out.  The squared
    misses, relative to the targets, are minimised by accelerated projected
    gradient steps, longer ones for documents of domains with few tokens.
    Steps go on until every domain is within ``tolerance`` of all tokens, or
    until ``patience`` steps have not lowered the squared misses by a
    thousandth.  Targets missed even then are logged and listed in ``unmet``.
    Every step is one aggregation over all documents, and the driver receives
    a few numbers per domain.
    """
    # Equal posteriors have equal rates, so their documents count as one with all their tokens.
    judged = cut_lineage(judged.groupBy("domains").agg(F.sum("n_tokens").alias("n_tokens")))
    size = len(domains)

    def gather(measure, *shape: int) -> np.ndarray:
        """Sum the array ``measure(tokens, domains)`` over all documents."""

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = sum(measure(b["n_tokens"].to_numpy(float), np.stack(b["domains"])) for b in batches if len(b))
            if not np.isscalar(total):
                yield pd.DataFrame({"place": range(total.size), "total": total.ravel()})

        rows = judged.mapInPandas(add, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
        sums = np.zeros(shape)
        for row in rows.collect():
            sums.flat[row["place"]] = row["total"]
        return sums

    present = gather(lambda tokens, shares: tokens @ shares, size)
    total = total_tokens or present.sum()
    wanted = np.array([targets.get(name, 0.0) for name in domains])
    wanted = wanted / (wanted.sum() or 1)
    if whole in domains and wanted[domains.index(whole)]:
        # The fit may end a tolerance short of the target.
        at = domains.index(whole)
        total = max(total, present[at] / max(wanted[at] - 2 * tolerance, wanted[at] / 2))
    wanted = wanted * total
    mixture = Mixture(1.0, np.zeros(size), [], present)
    if present.any() and wanted.any():
        _descend(mixture, gather, wanted, tolerance, patience)
    for name, expected, target in zip(domains, mixture.expected, wanted):
        if abs(expected - target) > tolerance * total:
            mixture.unmet[name] = float(expected), float(target)
    for name in targets.keys() - set(domains):
        mixture.unmet[name] = 0.0, float(targets[name] / (sum(targets.values()) or 1) * total)
    for name, (expected, target) in mixture.unmet.items():
        LOG.warning("Domain %s gets %.0f expected tokens instead of %.0f", name, expected, target)
    return mixture


def _descend(mixture: Mixture, gather: Callable[..., np.ndarray], wanted: np.ndarray, tolerance: float, patience: int) -> None:
    """Add steps to ``mixture`` until the wanted tokens are met or the misses stop falling."""
    size, present = len(wanted), mixture.expected
    mixture.start = wanted.sum() / present.sum()
    weights = 1 / np.maximum(wanted, 0.01 * wanted.sum())
    scale = 1 / (weights * np.maximum(present, 1e-9 * present.sum()))
    overlap = gather(lambda tokens, shares: shares.T @ (shares * (tokens * (shares @ scale))[:, None]), size, size)
    root = np.sqrt(weights)
    mixture.scale = scale / np.linalg.eigvalsh(root[:, None] * overlap * root).max()
    misses: list[float] = []
    best = speed = 0
    while True:
        reached, ahead = gather(lambda tokens, shares: np.stack([(tokens * r) @ shares for r in mixture.walk(shares)]), 2, size)
        misses.append(float(weights @ (reached - wanted) ** 2))
        met = np.abs(reached - wanted).max() <= tolerance * wanted.sum()
        if met or misses[-1] <= misses[best]:
            best, mixture.expected = len(misses) - 1, reached
        if met or len(misses) > patience and min(misses[-patience:]) > 0.999 * min(misses[:-patience]):
            break
        if len(misses) > 1 and misses[-1] > misses[-2]:
            # The momentum has carried the rates too far, so the next step starts from the rates themselves.
            mixture.steps[-1], ahead, speed = (mixture.steps[-1][0], 0.0), reached, 0
        mixture.steps.append((weights * (ahead - wanted), speed / (speed + 3)))
        speed += 1
    del mixture.steps[best:]


def add_rates(judged: DataFrame, mixture: Mixture, key: str = "doc_id") -> DataFrame:
    """Add ``rate``, a document's expected number of uses, and ``copies``, a whole number.

    ``copies`` rounds the rate up or down by a hash of ``key``, so that it is
    right on average.  Columns of these names are replaced.
    """

    @F.pandas_udf("double")
    def rate(domains: pd.Series) -> pd.Series:
        return pd.Series(mixture.rates(np.stack(domains)) if len(domains) else [], dtype="float64")

    return _with_copies(judged.withColumn("rate", rate.asNondeterministic()(F.col("domains"))), key)


def document_rates(
    docs: DataFrame, labels: DataFrame, domain: str, targets: Mapping[str, float], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """How often to use each row of ``docs`` so that the domains' expected tokens meet ``targets``.

    Returns the key, ``n_tokens``, ``domains`` (the posterior of each domain),
    ``rate`` and ``copies``.  Null texts have no token.  Without any labelled
    document every row has the rate 1 and no posterior.
    """
    model = fit_domains(docs, labels, domain, key, text)
    if model is None:
        counted = add_domains(docs, DomainModel(["unlabelled"], np.zeros(1), {}), text).select(key, "n_tokens")
        return counted.withColumns({
            "domains": F.lit(None).cast("array<double>"), "rate": F.lit(1.0), "copies": F.lit(1),
        })
    judged = cut_lineage(add_domains(docs, model, text).select(key, "n_tokens", "domains"))
    return add_rates(judged, fit_mixture(judged, model.domains, targets), key)


def _with_copies(rated: DataFrame, key: str) -> DataFrame:
    draw = F.pmod(F.xxhash64(F.lit("copies"), key), F.lit(1 << 20)) / (1 << 20)
    return rated.withColumn("copies", (F.floor("rate") + (draw < F.col("rate") % 1).cast("int")).cast("int"))


def mix_documents(
    docs: DataFrame, labels: DataFrame, domain: str, targets: Mapping[str, float], key: str = "doc_id", text: str = "text",
    whole: str | None = None,
) -> DataFrame:
    """Repeat or leave out rows of ``docs`` so that the domains' tokens meet ``targets``.

    Keeps the columns of ``docs``.  A document with ``copies`` n appears n
    times.  The total grows as far as the domain ``whole`` needs for a rate of 1.
    Null texts have no token and are judged like empty ones.
    Without any labelled document all rows stay as they are.
    """
    model = fit_domains(docs, labels, domain, key, text)
    if model is None:
        return docs
    mixture = fit_mixture(add_domains(docs.select(text), model, text), model.domains, targets, whole=whole)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            domains = [shared.value.posteriors(set(TERM.findall(value))) for value in batch.fillna("")]
            yield pd.Series(mixture.rates(np.stack(domains)) if domains else [], dtype="float64")

    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(key).alias("_key"), F.col(text).alias("_text"))
    rated = _with_copies(rows.select("_row", "_key", rate.asNondeterministic()("_text").alias("rate")), "_key")
    return rated.where("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
