"""Chat formatting of dialogues with several speakers, once per speaker's point of view."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotframe.functions.joins import salted_join

SYSTEM = "system"


def render_as(turns: list[tuple[str, str]], speaker: str) -> tuple[str, list[dict[str, int]]]:
    """One dialogue text in which ``speaker`` is the assistant, and the spans to train on.

    Others appear as users with their name; system turns keep their role.
    The beginning of a mark in a text or name is written ``<\\|``, so neither
    can pass for a turn.
    Spans are code points of the speaker's words and the mark that ends them.
    """
    parts: list[str] = []
    spans: list[dict[str, int]] = []
    at = 0
    for role, text in turns:
        text, name = text.replace("<|", "<\\|"), role.replace("<|", "<\\|")
        head = "assistant" if role == speaker else SYSTEM if role == SYSTEM else f"user name={name}"
        opening, body = f"<|{head}|>\n", f"{text}<|end|>\n"
        if role == speaker:
            spans.append({"start": at + len(opening), "end": at + len(opening) + len(body) - 1})
        parts += opening, body
        at += len(opening) + len(body)
    return "".join(parts), spans


def rotate_perspectives(turns: DataFrame, part_turns: int = 256) -> DataFrame:
    """Render every dialogue once for each of its speakers.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns
    are ignored.  Returns ``conv_id``, ``part``, ``speaker``, ``n_turns``,
    ``text`` and ``trained`` (spans of ``text`` with the speaker's own words).

    Dialogues longer than ``part_turns`` turn numbers come in consecutive
    parts, so no task gathers an endless one.  Every part is rendered for each
    speaker of the whole dialogue, so a speaker's parts in order give the whole
    dialogue.  A turn delivered twice counts once; different texts with one
    turn number follow each other by role and text.  Turns without a number
    end the last part, and further parts when there are more than
    ``part_turns`` of them.  A null role is the speaker ``unknown`` and a null
    text is empty.  A dialogue in which only the system speaks gives no row.
    """
    # A struct also joins dialogues whose id is null.
    said = turns.select(
        F.struct("conv_id").alias("dialogue"),
        F.floor(F.col("turn") / part_turns).cast("long").alias("part"),
        F.struct(
            F.col("turn").isNull().alias("unnumbered"), "turn",
            F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        ).alias("turn"),
    )
    # Only dialogues that may not fit one part need to be looked at as a whole.
    long = said.groupBy("dialogue").agg(
        F.collect_set("turn.role").alias("speakers"),
        F.min("part").alias("first"),
        F.coalesce(F.max("part"), F.lit(0)).alias("last"),
        F.ceil(F.count_if(F.col("part").isNull()) / part_turns).alias("ends"),
    ).where("first < last or ends > 0")
    ending = salted_join(said.where("part is null").drop("part"), long.select("dialogue", "last", "ends"), ["dialogue"])
    part = F.col("last") + F.pmod(F.xxhash64("turn.role", "turn.text"), "ends")
    placed = said.where("part is not null").unionByName(ending.select("dialogue", part.alias("part"), "turn"))
    present = salted_join(placed.select("dialogue", "part").distinct(), long.select("dialogue", "speakers"), ["dialogue"])
    listening = present.select("dialogue", "part", F.lit(None).cast(said.schema["turn"].dataType).alias("turn"), F.explode("speakers").alias("speaker"))
    dialogues = (
        placed.distinct().withColumn("speaker", F.col("turn.role")).unionByName(listening)
        .groupBy("dialogue", "part")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"), F.collect_set("speaker").alias("speakers"))
        .select("dialogue.conv_id", "part", "turns", "speakers")
    )
    kind = turns.schema["conv_id"].dataType.simpleString()

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            views = []
            for conv, part, rows, speakers in zip(batch["conv_id"], batch["part"], batch["turns"], batch["speakers"]):
                words = [(row["role"], row["text"]) for row in rows]
                views += [(conv, part, who, len(words), *render_as(words, who)) for who in sorted({*speakers} - {SYSTEM})]
            if views:
                yield pd.DataFrame(views, columns=["conv_id", "part", "speaker", "n_turns", "text", "trained"])

    return dialogues.mapInPandas(
        render,
        f"conv_id {kind}, part long, speaker string, n_turns int, text string, trained array<struct<start:int,end:int>>",
    )
