"""Link misspelt picker ids to the roster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2         # single-character edits between two spellings of one badge
LETTERS_PER_EDIT = 5   # letters of the roster id for each edit allowed


def _plain(picker: Column) -> Column:
    return F.lower(F.regexp_replace(picker, r"(?U)^\s+|\s+$", ""))


def logged_picker_ids(order_events: DataFrame, order_log: DataFrame, picker_states: DataFrame) -> DataFrame:
    """Every logged ``picker_id`` with the number of ``events`` that carry it, repeated deliveries once."""
    counted = None
    for table in (order_events, order_log.distinct(), picker_states.distinct()):
        found = table.where("picker_id IS NOT NULL").groupBy("picker_id").agg(F.count("*").alias("events"))
        counted = found if counted is None else counted.union(found)
    return counted.groupBy("picker_id").agg(F.sum("events").alias("events"))


def picker_id_variants(logged: DataFrame, pickers: DataFrame) -> DataFrame:
    """The roster id that each logged id off the roster most likely misspells, and by how many edits.

    Takes ``logged`` ids with their ``events``. Case and outer white space don't count,
    and digits must agree, since numbers tell badges apart. A roster id that may differ by
    n edits is cut into n + 1 pieces, one of which every such misspelling keeps, shifted by
    n letters at most. Only ids that share a piece are compared.
    """
    roster = pickers.select(F.col("picker_id").alias("roster_id")).distinct()
    unknown = logged.join(roster, logged.picker_id == roster.roster_id, "left_anti")
    digits = lambda plain: F.regexp_replace(plain, "[^0-9]", "")
    known = roster.withColumn("roster_plain", _plain(F.col("roster_id"))).withColumn("size", F.length("roster_plain"))
    known = known.withColumn("edits", F.least(F.floor(F.col("size") / LETTERS_PER_EDIT), F.lit(MOST_EDITS)).cast("int"))

    def piece_start(number: Column, size: Column, edits: Column) -> Column:
        return F.floor(number * size / (edits + 1)).cast("int")

    def piece(plain: Column, shift: Column) -> Column:
        number, size, edits = F.col("number"), F.col("size"), F.col("edits")
        start, end = piece_start(number, size, edits), piece_start(number + 1, size, edits)
        return F.when(start + shift >= 0, F.substr(plain, start + shift + 1, end - start))

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.withColumn("number", F.explode(F.sequence(F.lit(0), "edits")))

    keys = ["size", "number", "piece", "digits"]
    known = numbered(known).select(
        "roster_id", "roster_plain", "edits", "size", "number", piece(F.col("roster_plain"), F.lit(0)).alias("piece"),
        digits(F.col("roster_plain")).alias("digits"))
    # A misspelt id is cut as a roster id of each length that it may stand for.
    asked = unknown.select("picker_id", _plain(F.col("picker_id")).alias("plain"))
    asked = asked.withColumn("size", F.explode(F.sequence(
        F.greatest(F.length("plain") - MOST_EDITS, F.lit(0)), F.length("plain") + MOST_EDITS)))
    asked = numbered(asked.withColumn("edits", F.least(F.floor(F.col("size") / LETTERS_PER_EDIT), F.lit(MOST_EDITS)).cast("int")))
    asked = asked.withColumn("shift", F.explode(F.sequence(-F.col("edits"), F.col("edits")))).select(
        "picker_id", "plain", "size", "number", piece(F.col("plain"), F.col("shift")).alias("piece"),
        digits(F.col("plain")).alias("digits")).where("piece IS NOT NULL").distinct()
    distance = F.levenshtein("plain", "roster_plain")
    best = (
        asked.join(known, keys).withColumn("distance", distance).where("distance <= edits")
        .groupBy("picker_id").agg(F.min(F.struct("distance", "roster_id")).alias("best"))
    )
    return unknown.join(best, "picker_id", "left").select(
        "picker_id", "events", F.col("best.roster_id").alias("roster_id"), F.col("best.distance").alias("distance"))
