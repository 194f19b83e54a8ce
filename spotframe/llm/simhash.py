"""Near-duplicate documents through SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spotframe.llm.components import connected_components
from spotframe.llm.rows import cut_lineage

BITS = 64
HASH_BLOCK = 1 << 14

#: Reference fingerprints that every fingerprint's distance is measured to.
PIVOTS = np.array([xxh64_intdigest(str(k), 7) for k in range(16)], dtype=np.uint64)


def simhash(text: str, shingle_words: int) -> int:
    """Fingerprint of a whole text, as a signed 64-bit number.

    A bit is set when over half of the shingles' hashes have it.  Words are
    separated by ASCII white space and only A-Z are lower-cased.  A text with
    fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    spans = list(zip([0, *ends], ends[shingle_words - 1 :])) or [(0, len(joined) + 1)]
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(spans), HASH_BLOCK):
        hashes = [xxh64_intdigest(joined[a : b - 1], 42) for a, b in spans[at : at + HASH_BLOCK]]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def add_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """Add the long column ``fingerprint``; null texts count as empty."""

    @F.pandas_udf("long")
    def marks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t, shingle_words) for t in batch.fillna("")], dtype="int64")

    return docs.withColumn("fingerprint", marks(F.col(text)))


def group_links(nodes: np.ndarray, prints: np.ndarray, tables: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Link each fingerprint of a group to the smallest node of its component there.

    Two fingerprints' distances to one pivot differ by at most the distance
    between the two, so a pair with a larger difference in any place of the
    tables is discarded.  The rest is verified bit by bit.  A fingerprint that
    has joined a component is not compared again by its later members, which
    keeps dense groups close to linear.
    """
    links: list[tuple[int, int]] = []
    left = np.argsort(nodes)
    while len(left) > 1:
        root, left = left[0], left[1:]
        waiting = [root]
        while waiting and len(left):
            at = waiting.pop()
            near = np.flatnonzero((np.abs(tables[left] - tables[at]) <= max_bits).all(axis=1))
            near = near[np.bitwise_count(prints[left[near]] ^ prints[at]) <= max_bits]
            found = left[near]
            links += [(int(nodes[root]), int(nodes[k])) for k in found]
            waiting += list(found)
            left = np.delete(left, near)
    return links


def near_links(prints: DataFrame, max_bits: int = 4, extra_blocks: int = 3, slice_rows: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect every two fingerprints differing in at most ``max_bits`` bits.

    ``prints`` holds distinct ``fingerprint`` values, each with a ``node``.
    Fingerprints are cut into ``max_bits + extra_blocks`` blocks.  A close pair
    agrees on at least ``extra_blocks`` of them, so it meets in the group of
    one such choice of blocks.  Groups are compared in tiles of two slices of
    about ``slice_rows`` fingerprints, so no task holds an unbounded group.
    """
    blocks = max_bits + extra_blocks
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [int(np.array(sum(chosen), dtype=np.uint64).view(np.int64)) for chosen in combinations(parts, extra_blocks)]

    @F.pandas_udf("binary")
    def pivot_distances(fingerprint: pd.Series) -> pd.Series:
        far = np.bitwise_count(fingerprint.to_numpy().view(np.uint64)[:, None] ^ PIVOTS)
        return pd.Series([row.tobytes() for row in far])

    table = cut_lineage(prints.select("node", "fingerprint", pivot_distances("fingerprint").alias("far")))
    shared = F.array(*[F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    keyed = table.select("*", F.inline(shared))
    crowded = keyed.groupBy("i", "bits").agg(F.count("*").alias("n")).where("n > 1")
    slices = F.ceil(F.col("n") / slice_rows).cast("int")
    tiles = F.when(slices == 1, F.array(F.struct(F.lit(0).alias("x"), F.lit(0).alias("y")))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), slices - 1), lambda k: k != F.col("slice")),
            lambda k: F.struct(F.least(k, "slice").alias("x"), F.greatest(k, "slice").alias("y")),
        )
    )
    groups = (
        keyed.join(crowded, ["i", "bits"])
        .withColumn("slice", F.pmod(F.xxhash64("fingerprint"), slices).cast("int"))
        .select("i", "bits", "node", "fingerprint", "far", F.inline(tiles))
        .groupBy("i", "bits", "x", "y")
        .agg(F.collect_list(F.struct("node", "fingerprint", "far")).alias("rows"))
        .select("rows.node", "rows.fingerprint", "rows.far")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for nodes, prints, far in zip(batch["node"], batch["fingerprint"], batch["far"]):
                tables = np.frombuffer(b"".join(far), dtype=np.int8).reshape(-1, len(PIVOTS))
                links += group_links(np.asarray(nodes), np.asarray(prints).view(np.uint64), tables, max_bits)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return groups.mapInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """The near-duplicate component of every document: key, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest key that can be reached over fingerprints
    at most ``max_bits`` bits apart.  Keys are integers.  Equal fingerprints
    are compared once, however many documents share them.  Texts without
    words all have fingerprint 0.  Rows without a key get a component, but
    never name one.
    """
    marked = cut_lineage(add_fingerprint(docs, text, shingle_words).select(F.col(key).alias("_key"), "fingerprint"))
    prints = marked.groupBy("fingerprint").agg(F.min("_key").alias("node"))
    linked = connected_components(near_links(prints.where("node is not null"), max_bits), "a", "b")
    named = prints.join(linked, "node", "left").select(
        F.col("fingerprint"), F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(named, "fingerprint").select(F.col("_key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep one row of every near-duplicate group, the one with the smallest key.

    Rows are told apart by key and text together, so different texts that share
    a key are judged each on its own.  Rows without a key come last: one stays
    if no other row of its group has a key.
    """
    row = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(text).alias("digest"))
    marked = cut_lineage(add_fingerprint(docs, text, shingle_words).select(row.alias("row"), "fingerprint"))
    prints = cut_lineage(marked.groupBy("fingerprint").agg(F.min("row").alias("row")))
    linked = connected_components(near_links(prints.select("fingerprint", F.col("fingerprint").alias("node")), max_bits), "a", "b")
    grouped = prints.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "row", F.coalesce("component", "fingerprint").alias("component")
    )
    first = grouped.groupBy("component").agg(F.min("row").alias("first"))
    named = grouped.join(first, "component").select("fingerprint", "first")
    extra = marked.join(named, "fingerprint").where("row <> first").select("row.*").distinct()
    told = docs.select(F.struct(*docs.columns).alias("_row"), F.col(key).alias("_key"), F.xxhash64(text).alias("_digest"))
    kept = told.join(extra, (F.col("_digest") == F.col("digest")) & F.col("_key").eqNullSafe(F.col("key")), "left_anti")
    return kept.dropDuplicates(["_key", "_digest"]).select("_row.*")
