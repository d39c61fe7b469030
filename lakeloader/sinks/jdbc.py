"""Loading SQL tables: append, atomic full refresh, insert-new and upsert.

Rows move with Spark's parallel JDBC writer (prepared statements with bound
parameters, batched) into a staging table. One transaction on one
driver-side connection then applies them to the target: swap, insert the
new keys, or upsert. That connection is made in ``connect`` only, the one
place that reaches into the JVM gateway.

Spark commits each partition of a JDBC write on its own. A task that
committed and then lost its executor is run again, so the staging table
may hold some rows twice. The applying statement therefore selects
DISTINCT rows; a ``row_key`` (for example a source line id) keeps rows
that repeat on purpose apart. Loads through staging are thus exactly-once
and all-or-nothing. The plain parallel ``append`` without a row key is
at-least-once.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class JdbcTarget:
    """A table in a SQL database. ``table`` is the plain name; identifiers
    are quoted with ``quote`` when statements are built."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    quote: str = '"'
    batchsize: int = 1000
    # Upper bound on concurrent connections a write opens (Spark coalesces
    # to it), so a large cluster does not flood the database.
    num_partitions: int | None = 16

    def q(self, name: str) -> str:
        return f"{self.quote}{name}{self.quote}"

    @property
    def qualified(self) -> str:
        return self.q(self.table)

    def staging(self) -> "JdbcTarget":
        return JdbcTarget(self.url, f"{self.table}_stage_{uuid.uuid4().hex[:8]}",
                          dict(self.properties), self.quote, self.batchsize, self.num_partitions)


def connect(spark: SparkSession, target: JdbcTarget):
    """A JDBC connection on the driver, through the JVM gateway."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties.items():
        props.setProperty(k, str(v))
    driver = target.properties.get("driver")
    if driver:
        jvm.java.lang.Class.forName(driver)
    return jvm.java.sql.DriverManager.getConnection(target.url, props)


def execute(spark: SparkSession, target: JdbcTarget, statements: Sequence[str]) -> list[int]:
    """Run statements in one transaction; roll back and raise on any error."""
    conn = connect(spark, target)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        counts = [stmt.executeUpdate(s) for s in statements]
        conn.commit()
        return counts
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def table_columns(spark: SparkSession, target: JdbcTarget) -> dict[str, str]:
    """The target's columns in order, each with its declared type, e.g.
    ``VARCHAR(64)`` for text and the bare type name otherwise."""
    conn = connect(spark, target)
    try:
        rs = conn.getMetaData().getColumns(None, None, target.table, None)
        cols = {}
        while rs.next():
            name, tname, size = rs.getString("COLUMN_NAME"), rs.getString("TYPE_NAME"), rs.getInt("COLUMN_SIZE")
            text = tname.upper() in ("VARCHAR", "CHAR", "NVARCHAR", "CHARACTER VARYING")
            cols[name] = f"{tname}({size})" if text else tname
        return cols
    finally:
        conn.close()


def longest_texts(spark: SparkSession, target: JdbcTarget, columns: Sequence[str]) -> dict[str, int]:
    """Length of the longest value in each of the table's text columns."""
    if not columns:
        return {}
    conn = connect(spark, target)
    try:
        sizes = ", ".join(f"MAX(LENGTH({target.q(c)}))" for c in columns)
        rs = conn.createStatement().executeQuery(f"SELECT {sizes} FROM {target.qualified}")
        rs.next()
        return {c: rs.getInt(k) for k, c in enumerate(columns, 1)}
    finally:
        conn.close()


def _text_types(columns: dict[str, str]) -> dict[str, str]:
    return {c: t for c, t in columns.items() if "(" in t}


def _writer(df: DataFrame, target: JdbcTarget, mode: str):
    opts = {"url": target.url, "dbtable": target.qualified, "batchsize": str(target.batchsize)}
    if target.num_partitions:
        opts["numPartitions"] = str(target.num_partitions)
    # Spark narrows the last stage to the number of connections. A shuffle
    # before it keeps the stages that make the rows as wide as they were.
    return df.hint("rebalance").write.format("jdbc").mode(mode).options(**opts).options(**target.properties)


def read_table(spark: SparkSession, target: JdbcTarget, split_by: str | None = None, readers: int = 8) -> DataFrame:
    """The table's current rows, read over ``readers`` connections at once.

    ``split_by`` is an SQL expression with whole numbers, by whose remainder
    the rows are dealt to the readers; rows where it is null go to the first.
    It should have many values, but needs no index, key or even spread.
    Without it, the first column of whole numbers is taken, else the length
    of the first column of text, else there is one reader. The table must not
    change meanwhile, as each reader sees it at its own time.
    """
    split_by = split_by or _any_number(spark, target)
    properties = {k: str(v) for k, v in target.properties.items()}
    if split_by is None or readers < 2:
        return spark.read.jdbc(target.url, target.qualified, properties=properties)
    rest = f"ABS(MOD({split_by}, {readers}))"
    shares = [f"{rest} = {k}" for k in range(1, readers)]
    return spark.read.jdbc(target.url, target.qualified, properties=properties,
                           predicates=[f"({rest} = 0 OR ({split_by}) IS NULL)", *shares])


def _any_number(spark: SparkSession, target: JdbcTarget) -> str | None:
    columns = table_columns(spark, target)
    numbers = [target.q(c) for c, t in columns.items() if t.upper() in ("INTEGER", "INT", "BIGINT", "SMALLINT", "INT4", "INT8")]
    texts = [f"LENGTH({target.q(c)})" for c, t in columns.items() if "(" in t]
    return next(iter([*numbers, *texts]), None)


class _Staged:
    """Rows of ``df`` written to a fresh staging table, and the pieces of SQL
    that move them into the target."""

    def __init__(self, spark: SparkSession, df: DataFrame, target: JdbcTarget,
                 row_key: Sequence[str] = ()):
        self.target = target
        target_cols = table_columns(spark, target)
        self.text_types = _text_types(target_cols)
        self.columns = [c for c in df.columns if c in target_cols]
        self.row_key = [c for c in row_key if c not in self.columns]
        self.table = target.staging()
        _writer(df.select(*self.columns, *self.row_key), self.table, "overwrite").save()
        try:
            self._refuse_long_text(spark)
        except Exception:
            self.drop(spark)
            raise

    def _refuse_long_text(self, spark: SparkSession) -> None:
        """Text is never cut to fit: raise before the target is touched."""
        text = [c for c in self.columns if c in self.text_types]
        for c, longest in longest_texts(spark, self.table, text).items():
            room = int(self.text_types[c].partition("(")[2].rstrip(")"))
            if longest > room:
                raise ValueError(f"column {c} of {self.target.table} holds {room} characters; a value has {longest}")

    def value(self, c: str, alias: str = "s") -> str:
        """A staged column converted to the target's declared text type (the
        staging table holds Spark's default large-text type)."""
        ref = f"{alias}.{self.target.q(c)}"
        return f"CAST({ref} AS {self.text_types[c]})" if c in self.text_types else ref

    def distinct_rows(self) -> str:
        """Staged rows once each (a retried write may have staged some twice)."""
        q = self.target.q
        cols = [f"{self.value(c)} AS {q(c)}" for c in self.columns] + [f"s.{q(c)}" for c in self.row_key]
        return f"(SELECT DISTINCT {', '.join(cols)} FROM {self.table.qualified} s)"

    def insert(self, where: str = "") -> str:
        q = self.target.q
        names = ", ".join(q(c) for c in self.columns)
        values = ", ".join(f"d.{q(c)}" for c in self.columns)
        return (f"INSERT INTO {self.target.qualified} ({names}) SELECT {values} "
                f"FROM {self.distinct_rows()} d {where}")

    def key_matches(self, keys: Sequence[str], t: str, d: str) -> list[tuple[str, str]]:
        """(which rows of ``d``, how they match ``t``): plain equality for rows
        without a null in the key, which databases match by index or hash,
        and a null-safe comparison for the others."""
        q = self.target.q
        some_null = " OR ".join(f"{d}.{q(k)} IS NULL" for k in keys)
        equal = " AND ".join(f"{t}.{q(k)} = {d}.{q(k)}" for k in keys)
        null_safe = " AND ".join(
            f"({t}.{q(k)} = {d}.{q(k)} OR ({t}.{q(k)} IS NULL AND {d}.{q(k)} IS NULL))" for k in keys)
        return [(f"NOT ({some_null})", equal), (f"({some_null})", null_safe)]

    def drop(self, spark: SparkSession) -> None:
        execute(spark, self.target, [f"DROP TABLE {self.table.qualified}"])


def append(spark: SparkSession, df: DataFrame, target: JdbcTarget,
           row_key: Sequence[str] | None = None) -> int | None:
    """Append every row, without deduplication (the table must exist).

    With ``row_key`` (numeric columns that tell rows apart, kept out of the
    target) the rows go through staging and one transaction: exactly-once
    and all-or-nothing; returns the number inserted. Without it, partitions
    write straight to the target in parallel (at-least-once).
    """
    if not row_key:
        _writer(df, target, "append").save()
        return None
    staged = _Staged(spark, df, target, row_key)
    try:
        return execute(spark, target, [staged.insert()])[0]
    finally:
        staged.drop(spark)


def full_refresh(spark: SparkSession, df: DataFrame, target: JdbcTarget,
                 row_key: Sequence[str] | None = None) -> int:
    """Replace all rows of the target atomically, keeping its definition.

    Rows are staged in parallel into a new table; then one transaction
    deletes the old rows and inserts the staged ones. If anything fails the
    target keeps its old rows. An empty ``df`` empties the target.
    """
    staged = _Staged(spark, df, target, row_key or ())
    try:
        return execute(spark, target, [f"DELETE FROM {target.qualified}", staged.insert()])[1]
    finally:
        staged.drop(spark)


def upsert(spark: SparkSession, df: DataFrame, target: JdbcTarget, keys: Sequence[str]) -> int:
    """Insert or replace rows by key in one transaction (null keys match
    null keys). Rows carry absolute values, so applying the same rows twice
    leaves the table unchanged."""
    staged = _Staged(spark, df, target)
    try:
        deletes = [f"DELETE FROM {target.qualified} WHERE EXISTS (SELECT 1 FROM {staged.distinct_rows()} d "
                   f"WHERE {rows} AND {match})" for rows, match in staged.key_matches(keys, target.qualified, "d")]
        return execute(spark, target, [*deletes, staged.insert()])[-1]
    finally:
        staged.drop(spark)


def insert_new(spark: SparkSession, df: DataFrame, target: JdbcTarget, keys: Sequence[str]) -> int:
    """Insert rows whose key the target does not hold yet; never update.

    ``df`` must hold one row per key. The database checks the keys against
    the target (using its key index), inside the same transaction as the
    insert, so the load is atomic and a rerun inserts nothing. Returns the
    number of rows inserted.
    """
    staged = _Staged(spark, df, target)
    try:
        inserts = [staged.insert(f"WHERE {rows} AND NOT EXISTS (SELECT 1 FROM {target.qualified} t WHERE {match})")
                   for rows, match in staged.key_matches(keys, "t", "d")]
        return sum(execute(spark, target, inserts))
    finally:
        staged.drop(spark)


def embedded_database(name: str) -> str:
    """URL of an in-memory Derby database inside the Spark JVM.

    It lives in one JVM only, so it suits local runs and tests; on a cluster
    pass the URL of a real database instead.
    """
    return f"jdbc:derby:memory:{name};create=true"


EMBEDDED_PROPERTIES = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def local_target(spark: SparkSession, table: str, ddl_columns: str) -> JdbcTarget:
    """A fresh table in a fresh embedded database, created with ``ddl_columns``.

    The embedded engine's own log is discarded rather than written to the
    working folder (unless a log file is configured already)."""
    system = spark.sparkContext._jvm.java.lang.System
    if system.getProperty("derby.stream.error.file") is None:
        system.setProperty("derby.stream.error.file", os.devnull)
    target = JdbcTarget(embedded_database(f"db_{uuid.uuid4().hex[:10]}"), table, dict(EMBEDDED_PROPERTIES))
    execute(spark, target, [f"CREATE TABLE {target.qualified} ({ddl_columns})"])
    return target
