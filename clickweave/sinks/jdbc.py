"""Relational outputs: append-only inserts and keyed upserts over JDBC.

Connection details are parameters. Writes run in parallel from the executors
in batches; an upsert stages rows in a table first and merges them in one
statement, so a replayed batch leaves the target unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TEXT = 100


def _jvm_connection(spark: SparkSession, url: str, props: dict):
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    return jvm.java.sql.DriverManager.getConnection(url, jprops)


def execute(spark: SparkSession, url: str, statements: list[str], props: dict | None = None) -> None:
    """Run statements in one transaction (driver side, no data)."""
    conn = _jvm_connection(spark, url, props or {})
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        for s in statements:
            st.execute(s)
        st.close()
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def _quoted(names: list[str], dialect: str) -> list[str]:
    mark = "`" if dialect == "mysql" else '"'
    return [f"{mark}{n}{mark}" for n in names]


#: Numbers the staged rows of an insert, since equal rows of the target can come from different ones.
PLACE = "_seq"


def create_staging(table: str, staging: str, columns: list[str], dialect: str, numbered: bool = False) -> str:
    """An empty table with the target's own column types, so whatever fits there fits here;
    with ``numbered`` also a column ``_seq``."""
    end = "LIMIT 0" if dialect == "mysql" else "WITH NO DATA"
    number = f", CAST(0 AS {'SIGNED' if dialect == 'mysql' else 'BIGINT'}) AS {_quoted([PLACE], dialect)[0]}" if numbered else ""
    return f"CREATE TABLE {staging} AS SELECT {', '.join(_quoted(columns, dialect))}{number} FROM {table} {end}"


def insert_once(table: str, staging: str, columns: list[str], batch_id: int, dialect: str) -> list[str]:
    """Statements that move a staged batch into ``table`` unless it is there already.

    A staging task that ran twice has left its rows twice; ``_seq`` tells such copies from
    equal rows. The batch's number goes into ``<table>_batches`` (``batch_id BIGINT PRIMARY
    KEY``) in the same transaction, so both are stored or neither is.
    """
    names, place = ", ".join(_quoted(columns, dialect)), _quoted([PLACE], dialect)[0]
    return [f"INSERT INTO {table} ({names}) SELECT {names} FROM (SELECT DISTINCT {place}, {names} FROM {staging}) s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {table}_batches WHERE batch_id = {batch_id})",
            f"DELETE FROM {table}_batches WHERE batch_id = {batch_id}",
            f"INSERT INTO {table}_batches (batch_id) VALUES ({batch_id})"]


def merge_counts(table: str, staging: str, key: str, value: str, dialect: str) -> str:
    """The statement that gives each staged key its staged value in ``table``, also if it was staged twice."""
    k, v = _quoted([key, value], dialect)
    staging = f"(SELECT DISTINCT {k}, {v} FROM {staging})"
    if dialect == "mysql":
        return f"INSERT INTO {table} ({k}, {v}) SELECT {k}, {v} FROM {staging} s ON DUPLICATE KEY UPDATE {v} = VALUES({v})"
    return (f"MERGE INTO {table} t USING {staging} s ON t.{k} = s.{k} WHEN MATCHED THEN UPDATE SET {v} = s.{v} "
            f"WHEN NOT MATCHED THEN INSERT ({k}, {v}) VALUES (s.{k}, s.{v})")


def _stage(rows: DataFrame, url: str, table: str, name: str, props: dict, dialect: str) -> str:
    """Write rows in parallel into a new staging table; returns its name."""
    staging = f"{table}_{name}_{uuid.uuid4().hex[:8]}"
    columns = [c for c in rows.columns if c != PLACE]
    execute(rows.sparkSession, url, [create_staging(table, staging, columns, dialect, PLACE in rows.columns)], props)
    append_rows(rows, url, staging, props)
    return staging


def split_insertable(clicks: DataFrame, max_len: int = MAX_TEXT) -> tuple[DataFrame, DataFrame]:
    """Clicks the CLICKS table can hold (user and url present and at most
    ``max_len`` code points), and the rest as rejects."""
    fits = (F.col("user").isNotNull() & F.col("url").isNotNull()
            & (F.char_length("user") <= max_len) & (F.char_length("url") <= max_len))
    return clicks.where(fits), clicks.where(~fits)


def clicks_rows(clicks: DataFrame) -> DataFrame:
    """Clicks in the CLICKS table's columns, exactly as stored."""
    return clicks.select(*_click_columns())


def _click_columns() -> list[Column]:
    return [F.col("user").alias("USER"), F.col("url").alias("URL"), F.col("ts_ms").alias("timestamp")]


def append_rows(rows: DataFrame, url: str, table: str, props: dict | None = None, batch_size: int = 1000) -> None:
    rows.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=props or {})


def upsert_counts(spark: SparkSession, counts: DataFrame, url: str, table: str, key: str = "user",
                  value: str = "pv", props: dict | None = None, dialect: str = "standard") -> None:
    """Replace ``value`` of each key in ``counts`` in ``table`` (insert new keys).

    Rows go in parallel into a staging table, then one statement applies them;
    writing the same counts twice gives the same table.
    """
    props = props or {}
    staging = _stage(counts.select(key, value), url, table, "upsert", props, dialect)
    execute(spark, url, [merge_counts(table, staging, key, value, dialect)], props)
    execute(spark, url, [f"DROP TABLE {staging}"], props)


def insert_clicks(clicks: DataFrame, url: str, table: str, batch_id: int, props: dict | None = None,
                  dialect: str = "standard") -> None:
    """Insert clicks that fit the table, once per ``batch_id`` however often this or one of its tasks
    runs. Needs the table ``<table>_batches`` of :func:`insert_once`, one per job."""
    columns = clicks_rows(clicks).columns
    staging = _stage(clicks.select(*_click_columns(), F.col("seq").alias(PLACE)), url, table, "append", props or {}, dialect)
    execute(clicks.sparkSession, url, insert_once(table, staging, columns, batch_id, dialect), props)
    execute(clicks.sparkSession, url, [f"DROP TABLE {staging}"], props)


def append_writer(url: str, table: str, props: dict | None = None, dialect: str = "standard",
                  rejects: Callable[[DataFrame, int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function inserting each micro-batch of clicks that fit
    the table exactly once, also when the batch is replayed; the rest go to ``rejects``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        ok, bad = split_insertable(batch)
        insert_clicks(ok, url, table, batch_id, props, dialect)
        if rejects is not None:
            rejects(bad, batch_id)

    return write


def upsert_writer(url: str, table: str, key: str = "user", value: str = "pv", props: dict | None = None,
                  dialect: str = "standard") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for an update-mode count: each micro-batch's
    new totals are merged into ``table``; replaying a batch changes nothing."""

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_counts(batch.sparkSession, batch, url, table, key, value, props, dialect)

    return write
