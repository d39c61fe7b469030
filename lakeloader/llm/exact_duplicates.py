"""Exact copies, found by giving equal blocks of text equal integer names.

Texts are cut into blocks of a fixed number of characters. All distinct
blocks are sorted and numbered, and a block's number is its name. Then pairs
of adjacent names are sorted and numbered the same way, again and again,
until one name is left for each text. Two texts have the same name exactly if
they are equal: no step relies on a hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lakeloader.llm.frames import saved

# Sorting samples whole blocks for the driver, so they are kept small.
BLOCK_CHARS = 256


def _named(parts: DataFrame, of: list[str]) -> DataFrame:
    """``parts`` with an integer ``name``, equal where the columns ``of`` are."""
    names = saved(parts.select(*of).distinct().orderBy(*of).withColumn("name", F.monotonically_increasing_id()))
    same = [parts[c].eqNullSafe(names[c]) for c in of]
    return parts.join(names, same).select("row", "place", "name")


def text_names(rows: DataFrame) -> DataFrame:
    """(row, name) for rows (row, text): names are equal where texts are."""
    blocks = F.when(F.length("text") == 0, F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0)))
    names = saved(_named(rows.select("row", F.posexplode(blocks).alias("place", "block")), ["block"]))
    n_blocks = (names.agg(F.max("place")).first()[0] or 0) + 1
    done = []
    while n_blocks > 1:
        # The left name of a pair is never null; the right one is at an odd end.
        half = F.floor(F.col("place") / 2)
        pairs = names.groupBy("row", half.alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right"))
        names = saved(_named(pairs, ["left", "right"]))
        n_blocks = (n_blocks + 1) // 2
    return names.select("row", "name")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its other columns without the text, and
    keep_id, group_size and kept.

    Of equal texts the row with the largest id stays: ``keep_id`` is that id
    and ``group_size`` the number of rows with the text. A null text counts
    as empty. Where rows repeat both id and text, one of them stays. A row
    without an id stays only where no equal text has one. An empty table
    gives an empty result. Columns of ``docs`` named like the three new ones
    are replaced.

    Texts whose length and checksum no other text has are left out of the
    naming: a different checksum proves a different text, while an equal one
    proves nothing and is never relied on.
    """
    new = ["keep_id", "group_size", "kept"]
    others = [c for c in docs.columns if c not in (text_col, *new)]
    text = F.coalesce(text_col, F.lit(""))
    table = docs.select(
        F.struct(*others).alias("others"), F.col(id_col).alias("id"), text.alias("text"),
        F.struct(F.length(text).alias("length"), F.xxhash64(text).alias("checksum")).alias("sieve"))
    repeated = table.groupBy("sieve").agg(F.count("*").alias("n")).where("n > 1").select("sieve")
    suspects = saved(table.join(repeated, "sieve", "left_semi").withColumn("row", F.monotonically_increasing_id()))
    names = saved(text_names(suspects.select("row", "text")))
    groups = names.join(suspects.select("row", "id"), "row").groupBy("name").agg(
        F.max(F.struct("id", "row")).alias("last"), F.count("*").alias("group_size"))
    decided = names.join(groups, "name").select(
        "row", F.col("last.id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"))
    alone = table.join(repeated, "sieve", "left_anti").select(
        "others.*", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    return alone.union(suspects.join(decided, "row").select("others.*", *new))
