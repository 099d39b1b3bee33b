"""Chat formatting: every dialogue rendered once from the view of each of its participants.

In a participant's rendering their own turns are the assistant's and are trained on; everyone else's are
turns of named users, and system messages stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Turns in one output row at most, so that no dialogue has to fit into one task however long it is.
PART_TURNS = 256

SYSTEM = "system"
#: How characters that would break a turn's first line are written in a speaker's name.
ESCAPED = {"\\": "\\\\", "\n": "\\n", "\r": "\\r", "<|": "<\\|"}


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per dialogue, participant and part: ``text`` and ``masks``, the spans of ``text`` to train on.

    ``turns`` has conv_id, turn, role (the speaker) and text; other columns are ignored. Turn numbers
    ``k * part_turns`` up to the next multiple make up part ``k``; the parts of a perspective follow each other.
    Spans are in characters, end exclusive, and cover what the participant said with its end mark.

    Rows delivered twice count once, and different rows of the same turn follow each other by speaker and text. A
    missing or blank speaker is called ``unknown``, a missing text is empty. A row without dialogue or turn number belongs
    to no order: it makes a part of its own (``conv_id`` or ``part`` is null). A dialogue of system messages
    alone has no participant and no rendering. Different speakers keep different names. Marks of the format within a
    text are defused with a blank.
    """
    loose = F.col("conv_id").isNull() | F.col("turn").isNull()
    rows = (
        turns.select("conv_id", "turn", F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit("unknown")).alias("speaker"), F.coalesce("text", F.lit("")).alias("said"))
        .dropDuplicates()
        .withColumn("part", F.floor(F.col("turn") / part_turns))
        .withColumn("alone", F.when(loose, F.xxhash64("turn", "speaker", "said")).otherwise(0))
    )
    parts = rows.groupBy("conv_id", "part", "alone").agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "said"))).alias("turns"))

    # A dialogue's participants are few beside its turns; those of rows without a dialogue are their own speakers.
    dialogue = F.when(F.col("conv_id").isNull(), F.col("alone")).otherwise(0).alias("loose_id")
    people = rows.where(F.col("speaker") != SYSTEM).select("conv_id", dialogue, F.col("speaker").alias("participant")).distinct()
    views = parts.select("*", dialogue).alias("p").join(
        people.alias("q"), F.col("p.conv_id").eqNullSafe(F.col("q.conv_id")) & (F.col("p.loose_id") == F.col("q.loose_id"))
    ).select("p.conv_id", "p.part", "p.alone", "q.participant", "p.turns")

    own = lambda t: t.speaker == F.col("participant")
    # Backslashes go first, so that different speakers never get the same name.
    escape = lambda text, mark: F.replace(text, F.lit(mark), F.lit(ESCAPED[mark]))
    name = lambda t: reduce(escape, ESCAPED, t.speaker)
    opening = lambda t: F.when(own(t), "<|start|>assistant\n").when(t.speaker == SYSTEM, "<|start|>system\n").otherwise(
        F.concat(F.lit("<|start|>user name="), name(t), F.lit("\n")))
    pieces = F.transform("turns", lambda t: F.struct(
        opening(t).alias("head"), F.concat(F.replace(t.said, F.lit("<|"), F.lit("< |")), F.lit("<|end|>")).alias("body"), own(t).alias("own")))
    size = lambda x: (F.length(x.head) + F.length(x.body) + 1).cast("long")
    ends = F.aggregate(
        "pieces", F.struct(F.lit(0).cast("long").alias("at"), F.expr("array()").cast("array<struct<start:bigint,end:bigint>>").alias("spans")),
        lambda done, x: F.struct(
            (done.at + size(x)).alias("at"),
            F.when(x.own, F.concat(done.spans, F.array(F.struct((done.at + F.length(x.head)).alias("start"), (done.at + size(x) - 1).alias("end"))))).otherwise(done.spans).alias("spans"),
        ),
        lambda done: done.spans,
    )
    return views.withColumn("pieces", pieces).select(
        "conv_id", "participant", "part", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda x: F.concat(x.head, x.body, F.lit("\n"))), "").alias("text"),
        ends.alias("masks"),
    )


def conversation_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation as a training text from the view of each of its speakers."""
    return rotate_perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
