"""Personal data in texts: known forms, and identifiers found by context.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form. They are the seeds of a search for identifiers whose form is not
known, such as account or insurance numbers. The two words before a seed make
a lexical pattern ("account number", "reach me"). Patterns and the strings
that follow them form a graph. A pattern is as trustworthy as the share of
personal data among its different strings, and a string is as suspicious as
its patterns are trustworthy. Both are scored in turn a few times; strings
that end up well above doubt are reported as ``context``.

All work is done with Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from lakeloader.llm.frames import saved, texts

KINDS = ["email", "ip", "card", "phone", "context"]

# The forms. Where a form could start inside a run of its characters, a look
# behind makes it start at the front, and repeated parts never give back what
# they took; neither changes what is found, but long texts stay fast.
_FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Any run of identifier characters with four digits or more.
    "context": r"(?<![A-Za-z0-9#/_.-])(?:[A-Za-z#/_.-]*+[0-9]){4}(?:[A-Za-z0-9#/_.-]*[A-Za-z0-9])?",
}
# A character without which the form can't occur, to skip most texts.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
_IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
_TWO_WORDS = r"(\p{L}+[^\p{L}0-9]{1,3}\p{L}+)[^\p{L}0-9]{0,4}$"
_REACH = 80

ROUNDS = 3
# Different seeds that a pattern needs, and the score that a string needs.
LEAST_SEEDS = 3
LEAST_SCORE = 0.8

_SPAN = "struct<start:bigint,kind:int,end:bigint,text:string,pattern:string>"
# Matches that are counted up at once, at least.
_BLOCK = 64


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(_IP)
    if kind == "card":
        return (F.length(digits) <= 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Running totals by ``add`` of an array of longs, none below zero.

    A list is copied for each number appended to it. So totals are made for
    blocks of about the square root of the array's size, and then for the
    blocks themselves; long arrays take little more time per number than
    short ones."""
    none, zero = F.array().cast("array<bigint>"), F.lit(0).cast("bigint")
    last = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1)), zero)
    totals = lambda block: F.aggregate(block, none, lambda done, x: F.array_append(done, add(last(done), x)))
    size = F.greatest(F.lit(_BLOCK), F.ceil(F.sqrt(F.size(values))).cast("int"))
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), size)
    joined = lambda blocks: F.flatten(F.transform(
        F.arrays_zip(blocks.alias("block"), F.concat(F.array(zero), totals(F.transform(blocks, last))).alias("before")),
        lambda b: F.transform(F.coalesce(b["block"], none), lambda x: add(b["before"], x))))
    return _with(F.transform(starts, lambda at: totals(F.slice(values, at, size))), joined)


def _spans(kind: str) -> Column:
    """Places of the strings in the array column ``kind`` within ``text``, each
    with the two words before it in lower case (empty if there are none).

    A string ends after all gaps and strings up to it. The words before it are
    in its gap, or at the end of the string before."""
    found = F.col(kind)
    pieces = F.arrays_zip(found.alias("text"), F.split("text", F.lit(_FORMS[kind]), -1).alias("gap"),
                          F.concat(F.array(F.lit("")), found).alias("last"))
    steps = F.transform(F.filter(pieces, lambda x: x["text"].isNotNull()), lambda x: F.struct(
        x["text"].alias("text"), (F.length(x["gap"]) + F.length(x["text"])).cast("bigint").alias("size"),
        F.right(F.concat(x["last"], x["gap"]), F.lit(_REACH)).alias("before")))
    placed = _with(steps, lambda own: F.arrays_zip(
        own.alias("step"), _running(F.transform(own, lambda s: s["size"]), lambda a, b: a + b).alias("end")))
    spans = F.transform(F.filter(placed, lambda p: _valid(kind, p["step"]["text"])), lambda p: F.struct(
        (p["end"] - F.length(p["step"]["text"])).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), p["end"].alias("end"),
        p["step"]["text"].alias("text"), F.regexp_extract(F.lower(p["step"]["before"]), _TWO_WORDS, 1).alias("pattern")))
    return F.when(F.size(found) > 0, spans).otherwise(F.array()).cast(f"array<{_SPAN}>")


def _apart(known: Column, others: Column) -> Column:
    """Those of ``others`` that overlap none of ``known``. Others don't overlap
    each other. So of all spans in order, one is free if no known span before
    it reaches into it, and the next span is not a known one within it."""
    is_known = lambda s: s["kind"] < len(KINDS) - 1
    reach = lambda every: _running(
        F.transform(every, lambda s: F.when(is_known(s), s["end"]).otherwise(F.lit(0).cast("bigint"))), F.greatest)
    placed = _with(F.array_sort(F.concat(known, others)), lambda every: F.arrays_zip(
        every.alias("span"), reach(every).alias("reach"), F.slice(every, 2, F.size(every)).alias("next")))
    free = F.filter(placed, lambda p: ~is_known(p["span"]) & (p["reach"] <= p["span"]["start"]) & ~F.coalesce(
        is_known(p["next"]) & (p["next"]["start"] < p["span"]["end"]), F.lit(False)))
    return F.when((F.size(known) > 0) & (F.size(others) > 0), F.transform(free, lambda p: p["span"])).otherwise(others)


def _suspicious(edges: DataFrame) -> DataFrame:
    """Strings of the graph (pattern, text, seed) that context gives away."""
    edges = saved(edges.groupBy("pattern", "text").agg(F.max("seed").alias("seed")))
    scores = edges.groupBy("text").agg(
        F.max("seed").alias("known"), F.max("seed").cast("int").cast("double").alias("score"))
    for _ in range(ROUNDS):
        trust = edges.join(scores, "text").groupBy("pattern").agg(
            F.avg("score").alias("trust"), F.sum(F.col("known").cast("int")).alias("seeds")
        ).where(F.col("seeds") >= LEAST_SEEDS)
        # One minus the chance that all patterns of the string mislead.
        doubt = F.sum(F.log(F.greatest(1 - F.coalesce("trust", F.lit(0.0)), F.lit(1e-9))))
        scores = saved(edges.join(trust, "pattern", "left").groupBy("text").agg(
            F.max("seed").alias("known"), F.when(F.max("seed"), F.lit(1.0)).otherwise(1 - F.exp(doubt)).alias("score")))
    return scores.where((F.col("score") >= LEAST_SCORE) & ~F.col("known")).select("text")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and findings, an array of (kind, start,
    end, text) ordered by start and then kind.

    Positions count characters, the end is exclusive. Strings of one known
    form don't overlap, those of different forms may; a ``context`` string
    overlaps none of them. A null or empty text has no findings. Rows that
    repeat an id stay separate rows, a null id stays null, and an empty table
    gives an empty result. Other columns are ignored.
    """
    rows = texts(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))
    none = F.array().cast("array<string>")
    found = rows.select("*", *[
        F.when(F.contains("text", F.lit(_NEEDS[k])) if k in _NEEDS else F.lit(True),
               F.regexp_extract_all("text", F.lit(form), F.lit(0))).otherwise(none).alias(k)
        for k, form in _FORMS.items()])
    placed = found.select("doc_id", F.concat(*map(_spans, KINDS[:4])).alias("known"), _spans("context").alias("others"))
    spans = saved(placed.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "known", _apart(F.col("known"), F.col("others")).alias("others")))

    listed = lambda name, seed: spans.select("row", F.explode(name).alias("span")).select(
        "row", "span", "span.pattern", "span.text", F.lit(seed).alias("seed"))
    others = listed("others", False)
    edges = listed("known", True).union(others).where("pattern <> ''").select("pattern", "text", "seed")
    more = others.join(_suspicious(edges), "text").groupBy("row").agg(F.collect_list("span").alias("more"))
    every = F.array_sort(F.concat("known", F.coalesce("more", F.array().cast(f"array<{_SPAN}>"))))
    names = F.array(*map(F.lit, KINDS))
    return spans.join(more, "row", "left").select("doc_id", F.transform(every, lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text")
    )).alias("findings"))
