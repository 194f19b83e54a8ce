"""Packing tokenized documents into sequences of a fixed size, planned on length counts."""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import lru_cache
from string import punctuation
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotframe.llm.rows import cut_lineage
from spotframe.llm.token_alignment import byte_level_letters

CACHED_WORDS = 120_000
CACHED_WORD_CHARS = 64
CACHED_MARKS = 3
WORD_END = "\0"


class WordEncoder:
    """Token ids of whole texts for lower-casing tokenizers whose tokens never span white space.

    Equal words always get equal ids, so each worker remembers the ids of the
    words it has met and only runs the tokenizer on new ones.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.letters, self.is_last = letter_merges(tokenizer_file)
        self.closing: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as consecutive little-endian 32-bit numbers."""
        split = [lower_ascii(text).replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.older, self.known = self.known, {}
            new = set().union(*split)
        # Words in use move over from the older half of the cache.
        self.known.update({word: self.older.pop(word) for word in new.intersection(self.older)})
        new.difference_update(self.known)
        self._learn(new)
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))
        for word in [word for word in new if len(word) > CACHED_WORD_CHARS]:
            del self.known[word]

    def _closing_ids(self, marks: str) -> bytes:
        """Ids of the marks that close a word; short ones are remembered."""
        if marks in self.closing:
            return self.closing[marks]
        found = self.tokenizer.encode(marks, add_special_tokens=False).ids
        ids = pack(f"<{len(found)}I", *found)
        if len(marks) <= CACHED_MARKS:
            self.closing[marks] = ids
        return ids

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words; those of letters, with or without closing marks, are merged in one run.

        Marks after a letter are tokens of their own.  Only A-Z are lowered
        here; words with other capitals are left to the tokenizer.
        """
        plain, stems, rest = [], [], []
        for word in words:
            stem = word.rstrip(punctuation)
            if stem.isalpha() and (stem.isascii() or stem.islower() and is_normalized("NFC", stem)):
                plain.append(word)
                stems.append(stem)
            else:
                rest.append(word)
        merged = self.letters.encode_to_numpy(WORD_END.join([*stems, ""]).lower()).astype("<u4")
        ends = (4 * np.flatnonzero(self.is_last[merged]) + 4).tolist()
        merged, known = merged.tobytes(), self.known
        start = 0
        for word, stem, end in zip(plain, stems, ends):
            if word is stem:
                known[word] = merged[start:end]
            else:
                known[word] = merged[start:end] + self._closing_ids(word[len(stem) :])
            start = end
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            known[word] = pack(f"<{len(found.ids)}I", *found.ids)


def lower_ascii(text: str) -> str:
    """``text`` with A-Z lowered, unless that could change its tokens.

    Special tokens are told apart by case, and a combining accent may join a
    small letter but not its capital.
    """
    spelled = text.encode()
    if b"<|" in spelled or b"\xcc" in spelled or b"\xcd" in spelled:
        return text
    return spelled.lower().decode()


def letter_merges(tokenizer_file: str):
    """The merges of a byte-level vocabulary with word ends, and whether each id ends a word.

    An id is also the rank of its merge.  Words are closed by ``WORD_END``, which
    merges with the last byte before all else.
    """
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as handle:
        vocabulary = json.load(handle)["model"]["vocab"]
    letters, ranks = byte_level_letters(), {}
    is_last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    for token, i in vocabulary.items():
        spelled = token.removesuffix("</w>")
        is_last[i] = closes = spelled != token
        ranks[bytes(letters[letter] for letter in spelled) + WORD_END.encode() * closes] = i
    pattern = f"[^{WORD_END}]+{WORD_END}"
    return tiktoken.Encoding("letters", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), is_last


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize whole texts, close each with ``end_id`` and cut those over ``capacity``.

    Returns per piece the key, ``piece`` (from 0), ``start`` (ids of its
    document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit
    numbers).  Null and empty texts are one piece holding ``end_id``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.iloc[at : at + 256]
                pieces = [
                    (doc, start // capacity, start, ids[4 * start : 4 * (start + capacity)])
                    for doc, ids in zip(rows["key"], (ids + end for ids in encoder.encode(rows["text"].tolist())))
                    for start in range(0, len(ids) // 4, capacity)
                ]
                out = pd.DataFrame(pieces, columns=[key, "piece", "start", "ids"])
                out["length"] = out["ids"].map(len) // 4
                yield out[[key, "piece", "start", "length", "ids"]]

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(cut, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def plan_slots(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over a histogram of lengths.

    Returns rows ``(length, first_rank, per_sequence, first_sequence, offset)``:
    the pieces of a length with ranks from ``first_rank`` on fill consecutive
    sequences, ``per_sequence`` in each, from ``offset``.  Sequences with equal
    free space are handled as one run, so the plan's size depends on the
    number of lengths and not on the number of pieces.
    """
    free: dict[int, list[tuple[int, int]]] = {}
    spaces: list[int] = []
    plan: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def add(space: int, first: int, number: int) -> None:
        if space and number:
            if space not in free:
                insort(spaces, space)
            free.setdefault(space, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, int(counts[length])
        while left:
            best = bisect_left(spaces, length)
            if best < len(spaces):
                space = spaces[best]
                first, number = free[space].pop()
                if not free[space]:
                    del free[space], spaces[best]
            else:
                space, first = capacity, sequences
                number = -(-left // (capacity // length))
                sequences += number
            each = min(space // length, left)
            used = min(number, left // each)
            plan.append((length, rank, each, first, capacity - space))
            add(space - each * length, first, used)
            add(space, first + used, number - used)
            rank, left = rank + each * used, left - each * used
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = 4096, group_rows: int = 100_000) -> DataFrame:
    """Give each row a place in a sequence of at most ``capacity``: ``sequence_id`` and ``offset``.

    ``length`` must be between 1 and ``capacity``.  Only the counts per length
    reach the driver.  Rows then take the planned slots by their rank within
    their length.  Ranks come from groups of about ``group_rows`` rows, so a
    common length spreads over many tasks.  Equal rows get a slot each.
    """
    spark = pieces.sparkSession
    pieces = cut_lineage(pieces)
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan = plan_slots(counts, capacity)
    plan = spark.sparkContext.broadcast(plan[np.lexsort((plan[:, 1], plan[:, 0]))])

    groups = F.lit(-(-sum(counts.values()) // group_rows) or 1)
    names = pieces.columns
    rows = pieces.select(F.struct(*names).alias("row"), "length").withColumn(
        "group", F.pmod(F.xxhash64("row"), groups)
    )
    before = rows.groupBy("length", "group").agg(F.count("*").alias("n")).select(
        F.col("length").alias("of_length"), F.col("group").alias("of_group"),
        (F.sum("n").over(Window.partitionBy("length").orderBy("group")) - F.col("n")).alias("before"),
    )
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("length", "group").orderBy("row")) - 1).join(
        before, (F.col("length") == F.col("of_length")) & (F.col("group") == F.col("of_group"))
    )

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows, widest = plan.value, 1 << 45
        at = np.searchsorted(rows[:, 0] * widest + rows[:, 1], length * widest + rank, side="right") - 1
        _, first_rank, each, first, offset = rows[at].T
        nth = rank.to_numpy() - first_rank
        return pd.DataFrame({"sequence_id": first + nth // each, "offset": offset + nth % each * length.to_numpy()})

    placed = ranked.select("row", slot("length", F.col("rank") + F.col("before")).alias("slot"))
    return placed.select(
        *[F.col("row")[name].alias(name) for name in names if name not in ("sequence_id", "offset")], "slot.*"
    )
