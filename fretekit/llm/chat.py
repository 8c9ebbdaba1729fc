"""Training texts from dialogues, one for each speaker's point of view.

A dialogue is rendered once for every participant: that speaker's turns are the assistant's, all others
are users who carry their names (without bars and line breaks), and system turns stay system turns.  The mask lists the parts of the text
that the assistant says and that a model should learn to produce.

A long dialogue is cut into parts after every so many turns.  Every part is rendered for all participants of the whole
dialogue and begins with the system turns of the parts before it.  Without that beginning, whose length is given, the parts
of one speaker add up to the whole dialogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fretekit.llm.columns import placed
from fretekit.sources.sinks import run_folder

#: Turns of one training text; a longer dialogue continues in the next part.
PART_TURNS = 64


def _plain(text: Column) -> Column:
    """Text that cannot be taken for a turn's mark."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|", "< |")


def render_perspectives(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text", system: str = "system", part_turns: int = PART_TURNS) -> DataFrame:
    """One row per dialogue part and participant of the dialogue.

    Returns ``id_col``, ``part`` (from 0), ``speaker``, ``n_turns``, ``repeated`` (characters at the beginning that repeat
    system turns of earlier parts), ``rendered`` and ``mask`` (character ranges, end exclusive, of the assistant's turns with
    their end marks).  Turns follow their numbers, whatever these begin with or leave out, equal numbers the speaker and
    text; ``n_turns`` includes repeated system turns.  Repeated rows count once.  A missing speaker is called ``unknown``,
    a missing text is an empty turn, turns without a number come first.  Dialogues with system turns only give no row, nor
    does an empty table.  Other columns do not matter, whatever their names.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(speaker_col), F.lit("unknown")).alias("name"), F.col(text_col).alias("text"))
    rows = placed(rows.distinct(), "id", ["turn", "name", "text"], run_folder(turns.sparkSession, "dialogues"))
    parts = (rows.withColumn("part", F.floor(F.col("place") / part_turns).cast("long")).groupBy("id", "part")
             .agg(F.array_sort(F.collect_list(F.struct("turn", "name", "text"))).alias("turns"))
             .withColumn("names", F.array_remove(F.array_distinct(F.col("turns.name")), system)))
    # a row per part again, so that a dialogue of many parts is not joined in one task
    whole = (parts.groupBy(F.col("id").alias("whole_id")).agg(
                F.array_distinct(F.flatten(F.collect_list("names"))).alias("speakers"),
                F.flatten(F.collect_list(F.transform(F.filter("turns", lambda t: t["name"] == system), lambda t: F.struct(
                    F.col("part").alias("part"), t.alias("turn"))))).alias("rules"),
                F.collect_list("part").alias("own"))
             .withColumn("whole_part", F.explode("own"))
             .select("whole_id", "whole_part", "speakers", F.array_sort(F.transform(
                 F.filter("rules", lambda r: r["part"] < F.col("whole_part")), lambda r: r["turn"])).alias("rules")))
    parts = (parts.join(whole, F.col("id").eqNullSafe(F.col("whole_id")) & (F.col("part") == F.col("whole_part")))
             .select("id", "part", F.size("rules").alias("n_rules"), F.concat("rules", "turns").alias("turns"),
                     F.explode("speakers").alias("speaker")))
    speaker = F.col("speaker")

    def piece(turn: Column) -> Column:
        name = turn["name"]
        head = (F.when(name == speaker, F.lit("<|assistant|>\n")).when(name == system, F.lit("<|system|>\n"))
                .otherwise(F.concat(F.lit("<|user name="), F.translate(name, "\n|", "  "), F.lit("|>\n"))))
        return F.struct(head.alias("head"), F.concat(_plain(turn["text"]), F.lit("<|end|>\n")).alias("body"),
                        (name == speaker).alias("own"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def mark(state: Column, p: Column) -> Column:
        begin = state["at"] + F.length(p["head"])
        end = begin + F.length(p["body"])
        return F.struct(end.alias("at"), F.when(p["own"], F.concat(state["mask"], F.array(F.struct(
            begin.alias("start"), end.alias("end"))))).otherwise(state["mask"]).alias("mask"))

    repeated = F.aggregate(F.slice("pieces", 1, F.col("n_rules")), F.lit(0), lambda n, p: n + F.length(p["head"]) + F.length(p["body"]))
    return (parts.withColumn("pieces", F.transform("turns", piece))
            .select(F.col("id").alias(id_col), "part", "speaker", F.size("turns").alias("n_turns"), repeated.alias("repeated"),
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("rendered"),
                    F.aggregate("pieces", start, mark, lambda s: s["mask"]).alias("mask")))
