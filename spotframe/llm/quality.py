"""A quality classifier made of sparse weighted rules over text statistics."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotframe.llm.rows import bounded_sample, cut_lineage

#: A condition is (statistic, is_above, threshold); a rule is a set of them that must all hold.
Rule = frozenset[tuple[str, bool, float]]


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts over the whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    return {
        "n_chars": F.length(text),
        "n_words": F.size(words),
        "n_distinct": F.size(F.array_distinct(words)),
        "n_lines": F.size(F.split(text, r"\n")),
        "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_symbols": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")),
    }


def statistic_shares() -> dict[str, Column]:
    """What the rules test, from the counts of ``text_statistics``."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("n_chars", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("n_chars") / words,
        "distinct_share": F.col("n_distinct") / words,
        "words_per_line": F.col("n_words") / F.col("n_lines"),
        "upper_share": F.col("n_upper") / chars,
        "digit_share": F.col("n_digits") / chars,
        "symbol_share": F.col("n_symbols") / chars,
    }


@dataclass
class RuleEnsemble:
    """Rules with their log-odds weights."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The probability of label 1 as one column expression over the shares."""
        terms = [F.when(holds(rule), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.weights.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.intercept))))


def holds(rule: Rule) -> Column:
    tests = [F.col(name) > limit if above else F.col(name) <= limit for name, above, limit in sorted(rule)]
    return reduce(Column.__and__, tests)


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """Every path from the root of a printed decision tree to one of its nodes."""
    rules: set[Rule] = set()
    path: list[tuple[str, bool, float]] = []
    for line in description.splitlines():
        if test := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line):
            depth = len(test[1]) - 2
            path[depth:] = [(names[int(test[2])], test[3] == ">", float(test[4]))]
            rules.add(frozenset(path))
    return rules


def fit_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text",
    max_labels: int = 20_000, n_trees: int = 20, depth: int = 3, penalty: float = 0.002,
) -> RuleEnsemble:
    """Learn from at most about ``max_labels`` labelled documents.

    A forest of shallow trees proposes the rules, and a logistic regression
    with a lasso penalty weighs them and drops most.  Labels other than 0 and
    1 are ignored.  With fewer than two classes every text scores their share
    of label 1, or 0.5 without any label.
    """
    chosen = bounded_sample(labels.where(F.col(label).isin(0, 1)), key, max_labels)
    chosen = chosen.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("label"))
    # The chosen labels are bounded by max_labels, so the documents stay where they are.
    texts = documents.select(F.col(key).alias("_doc"), F.col(text).alias("_text"))
    rows = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_key"))
    shares = statistic_shares()
    rows = rows.select("label", *[c.alias(n) for n, c in text_statistics(F.col("_text")).items()])
    # Written before it is brought together, so that all tasks take part in reading the documents.
    rows = cut_lineage(rows.select("label", *[c.alias(n) for n, c in shares.items()])).coalesce(8).persist()
    try:
        classes = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
        if len(classes) < 2:
            return RuleEnsemble({0.0: -5.0, 1.0: 5.0}.get(next(iter(classes), None), 0.0), {})
        trees = RandomForestClassifier(
            labelCol="label", featuresCol="shares", numTrees=n_trees, maxDepth=depth, minInstancesPerNode=10,
            featureSubsetStrategy="onethird", seed=7,
        ).fit(VectorAssembler(inputCols=list(shares), outputCol="shares").transform(rows)).trees
        rules = sorted(set().union(*(tree_rules(tree.toDebugString, list(shares)) for tree in trees)), key=sorted)
        if not rules:
            return RuleEnsemble(0.0, {})
        tested = rows.select("label", *[holds(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
        fitted = LogisticRegression(
            labelCol="label", featuresCol="rules", elasticNetParam=1.0, regParam=penalty, maxIter=60
        ).fit(VectorAssembler(inputCols=tested.columns[1:], outputCol="rules").transform(tested))
    finally:
        rows.unpersist()
    return RuleEnsemble(fitted.intercept, {r: float(w) for r, w in zip(rules, fitted.coefficients.toArray()) if w})


def score_quality(documents: DataFrame, model: RuleEnsemble, text: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1) to every row; a column of that name is replaced.

    Null and empty texts get the score of a text without words.
    """
    names = documents.columns
    counted = documents.select(F.struct(*names).alias("_row"), *[c.alias(n) for n, c in text_statistics(F.col(text)).items()])
    shared = counted.select("_row", *[c.alias(n) for n, c in statistic_shares().items()])
    kept = [F.col("_row")[name].alias(name) for name in names if name.lower() != "quality_score"]
    return shared.select(*kept, model.score().alias("quality_score"))
