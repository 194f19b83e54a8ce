"""Which tokens of two tokenizers cover the same bytes of a text."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotframe.llm.rows import cut_lineage

#: How the byte-level tokenizer cuts a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_MARK = "▁"
REMEMBERED_WINDOWS = 200_000
REMEMBERED_BYTES = 64


def byte_level_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Bytes with a visible Latin-1 character are written as it; the others, in
    order, as the characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def byte_level_tokens(file: str) -> list[bytes]:
    """The bytes of every token id of a byte-level vocabulary file."""
    with open(file, encoding="utf-8") as handle:
        vocabulary = json.load(handle)["model"]["vocab"]
    letters = byte_level_letters()
    return [bytes(letters[letter] for letter in token) for token in sorted(vocabulary, key=vocabulary.get)]


def piece_tokens(processor) -> list[bytes]:
    """The bytes of every piece id; control pieces have none."""
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    return [
        b"" if processor.is_control(i) or processor.is_unknown(i)
        else bytes([int(piece[1:-1], 16)]) if processor.is_byte(i)
        else piece.replace(SPACE_MARK, " ").encode()
        for i, piece in enumerate(pieces)
    ]


def possible_links(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """Every pair of ids whose tokens can end together, as sorted ``first << 32 | second``.

    Of two such tokens, one ends with the other.  So the vocabularies alone
    bound the number of different links, whatever the corpus.
    """
    def by_bytes(tokens: list[bytes]) -> dict[bytes, list[int]]:
        ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(tokens):
            if token:
                ids.setdefault(token, []).append(i)
        return ids

    of_first, of_second = by_bytes(first), by_bytes(second)
    links = {a << 32 | b for a, token in enumerate(first) for at in range(len(token)) for b in of_second.get(token[at:], ())}
    links |= {a << 32 | b for b, token in enumerate(second) for at in range(len(token)) for a in of_first.get(token[at:], ())}
    return np.array(sorted(links), dtype=np.int64)


@dataclass
class Alignment:
    """Token counts of one text, its number of groups, the groups as text and links as places in ``Aligner.links``."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    links: bytes = b""


class Aligner:
    """Aligns the tokens of whole texts, remembering windows it has met.

    Ids of the second vocabulary follow those of the first, so one array of
    ids can hold the tokens of both sides.
    """

    def __init__(self, byte_level_file: str, piece_file: str) -> None:
        import sentencepiece
        import tiktoken

        first = byte_level_tokens(byte_level_file)
        self.byte_level = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(first)}, special_tokens={}
        )
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        second = piece_tokens(self.pieces)
        self.links, self.n_first = possible_links(first, second), len(first)
        self.tokens = [*first, *second]
        self.sizes = np.array([len(token) for token in self.tokens], dtype=np.int64)
        self.spaced = np.array([token[:1] == b" " for token in self.tokens], dtype=bool)
        digits = [str(i) for ids in (first, second) for i in range(len(ids))]
        #: How an id is written inside a group, and at the end of its side.
        self.written = [d + "," for d in digits] + [d + ("|" if i < len(first) else ";") for i, d in enumerate(digits)]
        self.known: dict[bytes, tuple[int, str, bytes]] = {}

    def align(self, texts: list[str | None]) -> list[Alignment]:
        """Align each text; those that the tokens of either side do not spell count none."""
        found = [Alignment() for _ in texts]
        kept, firsts, seconds = [], [], []
        for number, text in enumerate(texts):
            if text:
                spelled = b" " + text.encode()
                a = self.byte_level.encode_ordinary(" " + text)
                b = [self.n_first + i for i in self.pieces.encode(text)]
                if self.spell(a) == spelled == self.spell(b):
                    kept.append(number)
                    firsts.append(np.array(a))
                    seconds.append(np.array(b))
        if not kept:
            return found
        # Every text begins with a space on both sides, so the texts can be read as one.
        a, b = np.concatenate(firsts), np.concatenate(seconds)
        a_spaced, b_spaced = np.flatnonzero(self.spaced[a]), np.flatnonzero(self.spaced[b])
        anchors, in_a, in_b = np.intersect1d(
            self.starts(a)[a_spaced], self.starts(b)[b_spaced], assume_unique=True, return_indices=True
        )
        both, ends = interleave(a, b, np.append(a_spaced[in_a[1:]], len(a)), np.append(b_spaced[in_b[1:]], len(b)))
        packed = both.astype("<u4").tobytes()
        windows = [packed[start:end] for start, end in pairwise([0, *(4 * ends).tolist()])]
        aligned = self.align_windows(windows)
        ends = np.cumsum([self.sizes[ids].sum() for ids in firsts])
        at = 0
        for number, first, second, to in zip(kept, firsts, seconds, np.searchsorted(anchors, ends).tolist()):
            groups, listed, links = zip(*aligned[at:to])
            found[number] = Alignment(len(first), len(second), sum(groups), "".join(listed)[:-1], b"".join(links))
            at = to
        return found

    def spell(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def starts(self, ids: np.ndarray) -> np.ndarray:
        return self.sizes[ids].cumsum() - self.sizes[ids]

    def align_windows(self, windows: list[bytes]) -> list[tuple[int, str, bytes]]:
        """Number of groups, groups as text and links of every window; each different one is aligned once."""
        new = list({window for window in windows if window not in self.known})
        if new:
            if len(self.known) + len(new) > REMEMBERED_WINDOWS:
                self.known.clear()
                new = list(set(windows))
            self.known.update(zip(new, self.compare(new)))
        aligned = [self.known[window] for window in windows]
        for window in new:
            if len(window) > REMEMBERED_BYTES:
                del self.known[window]
        return aligned

    def compare(self, windows: list[bytes]) -> Iterator[tuple[int, str, bytes]]:
        """Find the groups of windows: their tokens end together where the running sizes of both sides are equal."""
        ids = np.frombuffer(b"".join(windows), dtype="<u4").astype(np.int64)
        a, b = ids[ids < self.n_first], ids[ids >= self.n_first]
        common, a_last, b_last = np.intersect1d(
            self.sizes[a].cumsum(), self.sizes[b].cumsum(), assume_unique=True, return_indices=True
        )
        links = np.searchsorted(self.links, a[a_last] << 32 | b[b_last] - self.n_first).astype("<u4").tobytes()
        a[a_last] += len(self.tokens)
        b[b_last] += len(self.tokens)
        both, ends = interleave(a, b, a_last + 1, b_last + 1)
        written = list(map(self.written.__getitem__, both.tolist()))
        to = np.cumsum([len(window) // 4 for window in windows])
        groups = np.searchsorted(ends, to, side="right")
        for (start, end), (first, last) in zip(pairwise([0, *to.tolist()]), pairwise([0, *groups.tolist()])):
            yield last - first, "".join(written[start:end]), links[4 * first : 4 * last]


def interleave(a: np.ndarray, b: np.ndarray, a_to: np.ndarray, b_to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sides' values part by part, the first side's before the second's, and where each part ends.

    Part ``i`` ends before ``a_to[i]`` on the first side and ``b_to[i]`` on the second.
    """
    both = np.empty(len(a) + len(b), dtype=np.int64)
    both[np.arange(len(a)) + np.repeat(np.append(0, b_to[:-1]), np.diff(a_to, prepend=0))] = a
    both[np.arange(len(b)) + np.repeat(a_to, np.diff(b_to, prepend=0))] = b
    return both, a_to + b_to


@lru_cache(maxsize=1)
def aligner(byte_level_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_level_file, piece_file)


def align_tokens(
    docs: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id", text: str = "text", digest: bool = False
) -> DataFrame:
    """Align the tokens of two tokenizers in every whole text.

    The first tokenizer reads a space and the text; the second adds the space
    itself.  Byte positions where tokens of both end cut the tokens into
    groups, and the last tokens of a group are linked.  Returns the key,
    ``n_a``, ``n_b``, ``n_groups``, ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``,
    or with ``digest`` their SHA-256) and ``links`` (32-bit places in
    ``Aligner.links``).

    Null and empty texts, and texts that either tokenizer does not keep byte by
    byte, count no tokens and have empty groups.  Every row gives one row.

    Both sides tokenize the whole text first.  Places where both go on with a
    token that begins with a space then cut it into windows, and each different
    window is aligned once.
    """

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = aligner(byte_level_file, piece_file)
        for batch in batches:
            # About a million characters at a time, so long texts come in small numbers.
            part = batch["text"].str.len().fillna(0).cumsum() // (1 << 20)
            for _, rows in batch.groupby(part):
                out = pd.DataFrame(own.align(rows["text"].tolist()))
                if digest:
                    out["groups"] = [g and hashlib.sha256(g.encode()).hexdigest() for g in out["groups"]]
                out.insert(0, key, rows["key"].array)
                yield out

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(aligned, f"`{key}` {kind}, n_a long, n_b long, n_groups long, groups string, links binary")


def count_links(aligned: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How often each pair of ids is linked in the whole corpus: ``place, a, b, n``.

    ``place`` is the pair's place in ``Aligner.links``, which bounds the rows.
    """

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        links = aligner(byte_level_file, piece_file).links
        counts = np.zeros(len(links), dtype=np.int64)
        for batch in batches:
            for found in batch["links"]:
                places, numbers = np.unique(np.frombuffer(found, dtype="<u4"), return_counts=True)
                counts[places] += numbers
        places = np.flatnonzero(counts)
        yield pd.DataFrame({"place": places, "a": links[places] >> 32, "b": links[places] & 0xFFFFFFFF, "n": counts[places]})

    parts = aligned.select("links").mapInPandas(tally, "place long, a long, b long, n long")
    return parts.groupBy("place", "a", "b").agg(F.sum("n").alias("n"))


def add_link_counts(aligned: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Add how the corpus bears out each row's links: ``n_links``, ``n_best`` and ``count_sum``.

    A link's count is how often its pair is linked in all rows.  ``n_best``
    counts links whose pair is the most frequent one of its second id, ties
    included; ``count_sum`` adds up the counts.
    """
    aligned = cut_lineage(aligned)
    counts = count_links(aligned, byte_level_file, piece_file).toPandas()
    counts["best"] = counts["n"] == counts.groupby("b")["n"].transform("max")
    size = int(counts["place"].max()) + 1 if len(counts) else 0
    numbers, best = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=bool)
    numbers[counts["place"]], best[counts["place"]] = counts["n"], counts["best"]
    table = aligned.sparkSession.sparkContext.broadcast((numbers, best))

    @F.pandas_udf("n_links long, n_best long, count_sum long")
    def judged(links: pd.Series) -> pd.DataFrame:
        numbers, best = table.value
        places = [np.frombuffer(found, dtype="<u4") for found in links]
        return pd.DataFrame({
            "n_links": [len(p) for p in places],
            "n_best": [int(best[p].sum()) for p in places],
            "count_sum": [int(numbers[p].sum()) for p in places],
        })

    return aligned.withColumn("judged", judged("links")).select("*", "judged.*").drop("judged")
