"""Text probabilities from word counts and the subword lattice of every word."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log, log10

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotframe.llm.rows import cut_lineage
from spotframe.llm.token_alignment import piece_tokens

FLUSH_WORDS = 500_000


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def log_sum(terms: list[float]) -> float:
    if len(terms) == 1:
        return terms[0]
    highest = max(terms)
    return highest + log(sum([exp(term - highest) for term in terms]))


@dataclass
class Spelling:
    """Natural log probabilities of word pieces and of the end of a word.

    A word is a space and its letters.  Its probability sums those of all
    ways to cut it into pieces.
    """

    pieces: dict[bytes, float]
    stop: float

    def __post_init__(self) -> None:
        #: Every beginning of a piece, with the piece's weight or None.
        self.beginnings = dict.fromkeys(piece[:end] for piece in self.pieces for end in range(1, len(piece))) | self.pieces

    def forward(self, word: bytes) -> tuple[list[float], list[list[tuple[int, float]]]]:
        """Log probability of every beginning of a word, and for each start where pieces end and their weights."""
        beginnings, size = self.beginnings, len(word)
        terms: list[list[float]] = [[] for _ in range(size + 1)]
        terms[0].append(0.0)
        reached, arcs = [], []
        for start in range(size):
            before = log_sum(terms[start])
            reached.append(before)
            found = []
            for end in range(start + 1, size + 1):
                weight = beginnings.get(word[start:end], 0.0)
                if weight:
                    terms[end].append(before + weight)
                    found.append((end, weight))
                elif weight is not None:
                    break
            arcs.append(found)
        reached.append(log_sum(terms[size]))
        return reached, arcs

    def log_probability(self, word: bytes) -> float:
        return self.forward(b" " + word)[0][-1] + self.stop

    def add_expected(self, word: bytes, used: Counter[bytes]) -> None:
        """Add how often each piece is used, on average over all ways to cut the word."""
        word = b" " + word
        reached, arcs = self.forward(word)
        total, after = reached[-1], [0.0] * len(reached)
        for start in range(len(word) - 1, -1, -1):
            rest = [weight + after[end] for end, weight in arcs[start]]
            after[start] = log_sum(rest)
            share = reached[start] - total
            for (end, _), term in zip(arcs[start], rest):
                used[word[start:end]] += exp(share + term)


def public_spelling(piece_file: str) -> Spelling:
    """Weights from the scores of a public vocabulary.

    Its scores are merge ranks, so a piece's weight falls with its rank.  Left
    out are pieces that lower-cased words cannot hold.
    """
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    weights: Counter[bytes] = Counter()
    for i, piece in enumerate(piece_tokens(processor)):
        if piece and piece == piece.lower() and len(piece[1:].split()) == (len(piece) > 1) and b" " not in piece[1:]:
            rank = processor.get_piece_size() if processor.is_byte(i) else -processor.get_score(i)
            weights[piece] += 1 / (1 + rank)
    return weighted_spelling(weights, sum(weights.values()) / 4)


def weighted_spelling(weights: Counter[bytes], stops: float) -> Spelling:
    total = log(sum(weights.values()) + stops)
    return Spelling({piece: log(n) - total for piece, n in weights.items()}, log(stops) - total)


def fit_spelling(words: DataFrame, start: Spelling, rounds: int = 1, prior: float = 1000.0) -> Spelling:
    """Adapt the weights to different ``word`` values, each counted once.

    Every round replaces a piece's weight by its expected use over all ways
    to cut all words.  The starting weights count like ``prior`` further pieces.
    """
    spelling, shared = start, words.sparkSession.sparkContext
    for _ in range(rounds):
        current = shared.broadcast(spelling)

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            used: Counter[bytes] = Counter()
            for batch in batches:
                for word in batch["word"]:
                    used[b""] += 1.0
                    current.value.add_expected(word, used)
            yield pd.DataFrame({"piece": list(used), "n": list(used.values())})

        found = words.select("word").mapInPandas(expect, "piece binary, n double").groupBy("piece").agg(F.sum("n").alias("n"))
        used = Counter({piece: prior * exp(weight) for piece, weight in start.pieces.items()})
        stops = prior * exp(start.stop)
        for row in found.collect():
            if row["piece"]:
                used[bytes(row["piece"])] += row["n"]
            else:
                stops += row["n"]
        spelling = weighted_spelling(used, stops)
    return spelling


def count_words(docs: DataFrame, text: str, learned: str) -> DataFrame:
    """How often each word of any text occurs in the texts to learn from: ``word, n``."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()

        def flush() -> pd.DataFrame:
            return pd.DataFrame({"word": list(counts), "n": list(counts.values())}).astype({"n": "int64"})

        for batch in batches:
            for value, learn in zip(batch["text"], batch["learned"]):
                words = words_of(value)
                counts.update(words if learn else dict.fromkeys(words, 0))
                if len(counts) > FLUSH_WORDS:
                    yield flush()
                    counts.clear()
        yield flush()

    rows = docs.select(F.col(text).alias("text"), F.col(learned).alias("learned"))
    return rows.mapInPandas(tally, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Totals:
    """Sums over the texts to learn from."""

    texts: int
    words: int
    distinct: int
    once: int
    twice: int

    @property
    def tokens(self) -> int:
        """Words and ends of texts."""
        return self.words + self.texts

    @property
    def discount(self) -> float:
        """How much of each word's count is left to words not seen."""
        return (self.once + 0.5) / (self.once + 2 * self.twice + 1)

    def word(self, n: int, spelled: float) -> float:
        """Log10 probability that the next token is a word counted ``n`` times and spelled with log probability ``spelled``."""
        new = log((self.discount * self.distinct + 1) / (self.words + 1)) + spelled
        chosen = log_sum([log((n - self.discount) / (self.words + 1)), new]) if n else new
        return (chosen + log((self.words + 1) / (self.tokens + 2))) / log(10)

    @property
    def end(self) -> float:
        """Log10 probability that the text ends."""
        return log10((self.texts + 1) / (self.tokens + 2))

    def smoothed(self, n: int) -> float:
        """Log10 share of a token counted ``n`` times, with 0.1 added to every count."""
        distinct = self.distinct + (self.texts > 0)
        return log10((n + 0.1) / (self.tokens + 0.1 * (distinct + 1)))


def common_count(words: DataFrame, most: int) -> float:
    """A count that at most ``most`` words reach, from the number of words per eighth of a doubling of ``n``."""
    size = F.floor(8 * F.log2("n"))
    reached = 0
    for row in words.where("n > 0").groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        reached += row["count"]
        if reached > most:
            return 2 ** ((row["size"] + 1) / 8)
    return 1


def score_texts(
    docs: DataFrame, piece_file: str, learned: str, key: str = "doc_id", text: str = "text", rounds: int = 1,
    common_words: int = 100_000,
) -> DataFrame:
    """Log10 probability of every whole text under a model learned from the rows where ``learned`` is true.

    Returns the key, ``learned``, ``n_tokens`` (words and the end), ``n_known``
    (those that occur in the learned texts), ``train_tokens``, ``base_score``
    (from word counts alone) and ``score``.

    A text is a row of words and an end.  A word is drawn by its count, less a
    discount, or spelled from pieces of a public vocabulary.  The discounts of
    all words are what spelled words share.  The probability of a spelled word
    sums over all ways to cut it into pieces, with weights fitted to the
    different learned words.  No word has probability 0.

    Null and empty texts hold only the end.  Repeated rows are each scored and
    each count in learning.  Without rows to learn from, words are spelled with
    the vocabulary's own weights.

    Up to ``common_words`` of the most frequent words reach every task; texts
    meet the scores of all others in a join, in which no word is common.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    words = cut_lineage(count_words(rows, "text", "learned"))
    sums = words.agg(F.sum("n"), *[F.count_if(test) for test in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2)]).first()
    totals = Totals(rows.where("learned").count(), *(int(n or 0) for n in sums))
    spelling = fit_spelling(words.where("n > 0"), public_spelling(piece_file), rounds)
    model = spark.sparkContext.broadcast((totals, spelling))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, spelling = model.value
        for batch in batches:
            batch["base"] = [totals.smoothed(n) for n in batch["n"]]
            batch["score"] = [totals.word(n, spelling.log_probability(word)) for word, n in zip(batch["word"], batch["n"])]
            yield batch

    judged = cut_lineage(words.mapInPandas(judge, "word binary, n long, base double, score double"))
    common = judged.where(F.col("n") >= common_count(judged, common_words)).toPandas()
    common = spark.sparkContext.broadcast(
        {bytes(word): (n > 0, base, score) for word, n, base, score in common.itertuples(index=False)}
    )

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, (totals, _) = common.value, model.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.iloc[at : at + 256]
                out = []
                for value in rows["text"]:
                    counts = Counter(words_of(value))
                    n_known, base, score = int(totals.texts > 0), totals.smoothed(totals.texts), totals.end
                    others = []
                    for word, n in counts.items():
                        if found := known.get(word):
                            n_known += n * found[0]
                            base += n * found[1]
                            score += n * found[2]
                        else:
                            others.append({"word": word, "times": n})
                    out.append((counts.total() + 1, n_known, base, score, others))
                out = pd.DataFrame(out, columns=["n_tokens", "n_known", "base", "score", "others"])
                yield pd.concat([rows[["key", "learned"]].reset_index(drop=True), out], axis=1)

    kind = rows.schema["key"].dataType.simpleString()
    parts = rows.mapInPandas(
        add_up,
        f"key {kind}, learned boolean, n_tokens long, n_known long, base double, score double, "
        "others array<struct<word binary, times long>>",
    )
    parts = cut_lineage(parts.withColumn("row", F.monotonically_increasing_id()))
    times = F.col("times")
    others = parts.select("row", F.inline("others")).join(judged, "word").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, times).otherwise(0)).alias("more_known"),
        F.sum(times * F.col("base")).alias("more_base"), F.sum(times * F.col("score")).alias("more_score"),
    )
    more = lambda name: F.col(name) + F.coalesce(F.col(f"more_{name.removeprefix('n_')}"), F.lit(0))
    return parts.drop("others").join(others, "row", "left").select(
        F.col("key").alias(key), "learned", "n_tokens", more("n_known").alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"), more("base").alias("base_score"), more("score").alias("score"),
    )
