"""Language identification with naive Bayes over hashed character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotframe.llm.ngram_bayes import NgramBayes, fit_ngram_bayes, normalised
from spotframe.llm.rows import bounded_sample

UNKNOWN = "und"
NUMBERED = re.compile(r"\S*\d\S*")


def fit_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", max_documents: int = 50_000
) -> NgramBayes | None:
    """Learn the languages named in ``lang`` from at most about ``max_documents`` whole texts.

    Rows with a null language are ignored.  Without any labelled row there is
    no model, and every text stays ``und``.
    """
    return fit_ngram_bayes(bounded_sample(labelled.where(F.col(lang).isNotNull()), key, max_documents), text, lang)


def identify_language(docs: DataFrame, model: NgramBayes | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (its posterior, 0 to 1) to every row.

    Texts that are null or hold no letter get ``und`` and a score of 0.
    Whatever their length, texts are read whole.  Columns of ``docs`` with
    these two names are replaced; all others stay.
    """
    found = docs.withColumn("lang_pred", _predicted(docs, model, text))
    return found.withColumns({"lang_score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang")})


def _predicted(docs: DataFrame, model: NgramBayes | None, text: str) -> Column:
    """The most likely language, its posterior, and whether the text resembles that language at all."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, typical boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bayes = shared.value
        for batch in batches:
            texts = batch.fillna("").tolist()
            result = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "typical": False}, index=range(len(texts)))
            known = [i for i, t in enumerate(texts) if bayes and any(map(str.isalpha, t))]
            if known:
                likelihoods = bayes.log_likelihoods([texts[i] for i in known])
                posteriors = normalised(likelihoods)
                result.loc[known, "lang"] = [bayes.classes[k] for k in posteriors.argmax(axis=1)]
                result.loc[known, "score"] = posteriors.max(axis=1)
                result.loc[known, "typical"] = resembles(bayes, [texts[i] for i in known], likelihoods)
            yield result

    # Marked non-deterministic so that a filter on the result does not run the model again.
    return predict.asNondeterministic()(F.col(text))


def resembles(bayes: NgramBayes, texts: list[str], likelihoods: np.ndarray) -> np.ndarray:
    """Whether each text looks like the texts of its most likely language.

    Numbers and keys make a short text unlikely in any language, so an unlikely
    text is judged again by its words without digits.
    """
    typical = bayes.typical(texts, likelihoods)
    words = {i: " ".join(NUMBERED.sub(" ", texts[i]).split()) for i in np.flatnonzero(~typical)}
    again = [i for i, rest in words.items() if any(map(str.isalpha, rest))]
    if again:
        rest = [words[i] for i in again]
        typical[again] = bayes.typical(rest, bayes.log_likelihoods(rest))
    return typical


def keep_identified(docs: DataFrame, model: NgramBayes | None, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """The rows whose language is recognised, with the columns of ``docs``.

    Its posterior is at least ``min_score``, and the text resembles the texts
    that the language was learned from.
    """
    found = docs.select(F.struct(*docs.columns).alias("_row"), _predicted(docs, model, text).alias("_lang"))
    return found.where((F.col("_lang.lang") != UNKNOWN) & (F.col("_lang.score") >= min_score) & F.col("_lang.typical")).select("_row.*")
