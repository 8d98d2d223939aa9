"""Training dialogues from every participant's point of view, with Spark SQL functions alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rotate_perspectives(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    context_speakers: tuple[str, ...] = ("system",),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render each conversation once for every participant, who speaks as the assistant.

    Returns ``(<conversation_column>, perspective, part, n_turns, rendered, masks)``. A turn is
    rendered as ``<|assistant|>text<|end|>``, as ``<|user name=speaker|>text<|end|>`` for all
    others, or as ``<|system|>text<|end|>`` for ``context_speakers``, who set the scene and have
    no perspective. ``masks`` holds the ``start`` and ``end`` (exclusive, in characters) of what
    the assistant has to learn: its texts and their end marks. ``<|`` within a text or name
    becomes ``< |``, so that no text can pass for a mark.

    Turns go in order of their number, ties by speaker and text. A conversation comes in parts
    of ``turns_per_part`` turn numbers, so that the longest one still fits in memory. NULL texts
    are empty; NULL speakers are called ``unknown``; NULL turn numbers come first.
    """
    said = turns.select(
        F.col(conversation_column).alias("conversation"),
        F.col(turn_column).alias("turn"),
        F.replace(F.coalesce(F.col(speaker_column), F.lit("unknown")), F.lit("<|"), F.lit("< |")).alias("speaker"),
        F.replace(F.coalesce(F.col(text_column), F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"),
    ).withColumn("part", F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)))
    context = F.col("speaker").isin(*context_speakers)
    views = said.where(~context).select(F.col("conversation").alias("of"), F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    head = (
        F.when(own, F.lit("<|assistant|>"))
        .when(context, F.concat(F.lit("<|"), "speaker", F.lit("|>")))
        .otherwise(F.concat(F.lit("<|user name="), "speaker", F.lit("|>")))
    )
    order = Window.partitionBy("conversation", "perspective", "part").orderBy("turn", "speaker", "text")
    rendered = (
        said.join(views, F.col("conversation").eqNullSafe(F.col("of")))
        .withColumn("head", head)
        .withColumn("piece", F.concat("head", "text", F.lit("<|end|>")))
        .withColumn("place", F.row_number().over(order))
        .withColumn("end", F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("mask", F.when(own, F.struct((F.col("end") - F.length("piece") + F.length("head")).alias("start"), "end")))
    )
    pieces = F.array_sort(F.collect_list(F.struct("place", "piece")))
    return rendered.groupBy("conversation", "perspective", "part").agg(
        F.count("*").alias("n_turns"),
        F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("rendered"),
        F.array_sort(F.collect_list("mask")).alias("masks"),
    ).withColumnRenamed("conversation", conversation_column)
