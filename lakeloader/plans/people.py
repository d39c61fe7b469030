"""People jobs: projections, filters, counts, views, a Parquet round trip,
a bounded preview, per-person action summaries and gender enrichment.

Input table ``people``: ``person_id`` (unique), ``name``, ``age``, ``city``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloader.functions import text as tx
from lakeloader.operators.relational import count_rows, group_count, preview
from lakeloader.session import load_table, unique_name, work_dir
from lakeloader.sinks import catalog
from lakeloader.sinks.files import read_files, write_files
from lakeloader.sources.files import named_string_columns, read_lines

TABLE = "people"


def people(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, TABLE)


def age_next_year(spark: SparkSession, root: str) -> DataFrame:
    """Name with age plus one (null age stays null)."""
    return people(spark, root).select("person_id", "name", (F.col("age") + 1).alias("age_next"))


def older_than(spark: SparkSession, root: str, age: int = 21) -> DataFrame:
    """People strictly older than ``age``; null ages are dropped."""
    return people(spark, root).where(F.col("age") > age).select("person_id", "name", "age")


def count_by_age(spark: SparkSession, root: str) -> DataFrame:
    """People per age, null age its own group."""
    return group_count(people(spark, root), ["age"])


def total_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of people rows."""
    return count_rows(people(spark, root))


def first_by_id(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` people with the smallest ids, in id order."""
    return preview(people(spark, root), n, ["person_id"])


VIEW_SQL = "SELECT * FROM {view}"


def view_sql(spark: SparkSession, root: str, view: str | None = None) -> DataFrame:
    """Register (or replace) people as a session view and query it with SQL."""
    view = view or unique_name("people")
    name = catalog.share_view(people(spark, root), view)
    return spark.sql(VIEW_SQL.format(view=name))


def global_view(spark: SparkSession, root: str, view: str = "people_shared") -> DataFrame:
    """Share people application-wide and read them from a new session.

    The view is replaced on every run, so running twice succeeds."""
    name = catalog.share_view(people(spark, root), view, application_wide=True)
    return spark.newSession().sql(VIEW_SQL.format(view=name))


def text_fields(spark: SparkSession, path: str, names: str = "name age", view: str | None = None) -> DataFrame:
    """People from text files with one person per line, fields separated by
    commas, queried through a session view. The string columns are named by
    ``names`` at run time; all but the first lose white space at their ends."""
    rows = named_string_columns(read_lines(spark, path), names, strip=names.split()[1:])
    return spark.sql(VIEW_SQL.format(view=catalog.share_view(rows, view or unique_name("people_text"))))


def teen_names_roundtrip(spark: SparkSession, root: str, out: str | None = None,
                         low: int = 13, high: int = 19) -> DataFrame:
    """Write people to a new Parquet location (failing if it exists), read
    the files back and keep people aged ``low`` to ``high`` inclusive."""
    out = out or work_dir(spark, "people_parquet")
    write_files(people(spark, root), out, "parquet", mode="errorifexists")
    back = read_files(spark, out, "parquet")
    back.createOrReplaceTempView(view := unique_name("people_back"))
    return spark.sql(f"SELECT person_id, name, age FROM {view} WHERE age >= {low} AND age <= {high}")


def action_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per person: number of actions, first and last non-null action time.

    Actions are aggregated per person first (partial aggregation absorbs a
    hot person), then joined to people, so the join sees one row per id.
    """
    acts = load_table(spark, root, "action_log").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_actions"), F.min("time").alias("first_time"),
        F.max("time").alias("last_time"))
    return people(spark, root).select("person_id").join(acts, "person_id", "left").select(
        "person_id", F.coalesce("n_actions", F.lit(0)).alias("n_actions"), "first_time", "last_time")


def name_key(c):
    """Matching key for first names: white space trimmed, lower case."""
    return F.lower(tx.strip(c))


def gender_by_name(lookup: DataFrame) -> DataFrame:
    """Most frequent gender per name key from (name, gender) rows; genders
    are trimmed and upper-cased, empty ones ignored; a tie gives null."""
    g = lookup.select(name_key(F.col("name")).alias("key"),
                      F.upper(tx.strip(F.col("gender"))).alias("g")).where(F.col("g") != "")
    counts = group_count(g, ["key", "g"], "c")
    w = Window.partitionBy("key").orderBy(F.desc("c"))
    top = counts.withColumn("r", F.rank().over(w)).where(F.col("r") == 1)
    return top.groupBy("key").agg(F.count(F.lit(1)).alias("tied"), F.first("g").alias("g")).select(
        "key", F.when(F.col("tied") == 1, F.col("g")).alias("gender"))


def with_gender(persons: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach the looked-up gender to each person by first name."""
    genders = gender_by_name(lookup)
    keyed = persons.withColumn("key", name_key(F.col("name")))
    return keyed.join(genders, "key", "left").select("person_id", "name", "gender")


# --- The same results stated in SQL (DuckDB dialect, tables as views) -------

AGE_NEXT_YEAR_SQL = "SELECT person_id, name, age + 1 AS age_next FROM people"
OLDER_THAN_21_SQL = "SELECT person_id, name, age FROM people WHERE age > 21"
COUNT_BY_AGE_SQL = "SELECT age, count(*) AS n FROM people GROUP BY age"
TOTAL_COUNT_SQL = "SELECT count(*) AS n FROM people"
FIRST_20_BY_ID_SQL = "SELECT person_id, name, age, city FROM people ORDER BY person_id LIMIT 20"
ALL_PEOPLE_SQL = "SELECT person_id, name, age, city FROM people"
TEEN_NAMES_SQL = "SELECT person_id, name, age FROM people WHERE age BETWEEN 13 AND 19"
ACTION_SUMMARY_SQL = """
SELECT p.person_id, count(a.person_id) AS n_actions,
       min(timezone('UTC', a.time)) AS first_time, max(timezone('UTC', a.time)) AS last_time
FROM people p LEFT JOIN action_log a ON a.person_id = p.person_id
GROUP BY p.person_id
"""
GENDER_BY_FIRST_NAME_SQL = r"""
WITH lines AS (
  SELECT regexp_replace(line, '\r$', '') AS t FROM gender_lines WHERE line_no <> 1
), rows AS (
  SELECT string_split(t, ',')[1] AS name, string_split(t, ',')[2] AS gender
  FROM lines WHERE t <> '' AND len(string_split(t, ',')) = 2
), votes AS (
  SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS k,
         upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS g, count(*) AS c
  FROM rows WHERE regexp_replace(gender, '^\s+|\s+$', '', 'g') <> '' GROUP BY ALL
), best AS (
  SELECT k, CASE WHEN count(*) = 1 THEN any_value(g) END AS gender
  FROM (SELECT *, rank() OVER (PARTITION BY k ORDER BY c DESC) AS r FROM votes) WHERE r = 1
  GROUP BY k
)
SELECT p.person_id, p.name, b.gender
FROM people p LEFT JOIN best b ON b.k = lower(regexp_replace(p.name, '^\s+|\s+$', '', 'g'))
"""
