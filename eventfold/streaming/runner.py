"""Running jobs over logs read as streams.

Three patterns, all restartable from their checkpoint:

* **Appending without copies** (routing, change feed): each micro-batch writes the rows
  that no earlier one has written, under its batch id, so a replayed batch overwrites
  its own output.  Copies share their ``ts``, and output lies in a folder for each day, so
  a batch is compared only with the days it touches, however late a row arrives.
* **Keyed upserts** (current-state tables): each micro-batch's rows are folded to one
  row per key and written as that batch's delta, under a folder named by batch id, so
  a replayed batch overwrites its own delta; deltas are merged level by level.  The table is the newest row per key over
  all deltas -- a max, so batch order and replays do not matter.
* **Keyed recompute** (jobs whose answer depends on the order of all earlier rows):
  each micro-batch lands its rows (again under its batch id) and the batch job is
  re-run over the landed history of the games the batch touched.  For every game the
  published result is the one computed by the newest batch that touched it, which saw
  all of that game's rows, whatever order they arrived in.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.operators.changelog import latest_per_key
from eventfold.schemas import TABLE_SCHEMAS

STATEFUL_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a single ``.parquet`` file becomes a
    glob matching just that file (the source lists folders, not files)."""
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log ``name`` from ``folder`` with its explicit schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(os.path.join(folder, f"{name}.parquet")))


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of several logs, each row tagged with its log in ``_log``."""
    out = None
    for name, s in streams.items():
        t = s.withColumn("_log", F.lit(name))
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out


def run_to_end(writer, checkpoint: str):
    """Start a stream writer with the available-now trigger and wait until it has
    processed everything available; rerunning with the same checkpoint resumes."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df.drop("batch") if "batch" in df.columns else df


# Appending without copies ----------------------------------------------------

def append_new(path: str, schema: str, identity: list[str], sink: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing the rows whose ``identity`` is not yet in ``path``.

    Copies are equal in ``ts``, so output lies in a folder for each UTC day and a batch is
    compared only with the days it touches.  The values of the column ``sink`` get folders of
    their own; one write fills them all, so that a batch is in every sink or in none.
    """
    folders = [sink, "day"] if sink else ["day"]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(identity).withColumn("day", F.to_date("ts"))
        if batch_id:
            earlier = batch.sparkSession.read.schema(f"{schema}, batch bigint, day date").parquet(path)
            earlier = earlier.filter(F.col("batch") < batch_id).select("day", *identity)
            touched = rows.select("day").distinct()
            rows = rows.join(earlier.join(touched, "day", "left_semi"), ["day", *identity], "left_anti")
        rows.write.mode("overwrite").partitionBy(*folders).parquet(os.path.join(path, f"batch={batch_id}"))

    return write


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything written by ``append_new``; a filter on the sink's column reads its folders only."""
    return spark.read.schema(f"{schema}, batch bigint, day date").parquet(path).drop("batch", "day")


# Keyed upserts ---------------------------------------------------------------


#: So many deltas of one level are merged into one of the next.
MERGED = 8


def upsert_batches(root: str, keys: list[str], order: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's newest row per key as a delta.

    Every ``MERGED`` deltas of a level become one of the next level, so that a row is rewritten
    only a few times and a table of n batches lies in about ``MERGED`` * log(n) folders.
    """

    def folder(level: int, last: int) -> str:
        return os.path.join(root, "deltas", f"level={level}", f"last={last}")

    def write(batch: DataFrame, batch_id: int) -> None:
        latest_per_key(batch, keys, order).write.mode("overwrite").parquet(folder(0, batch_id))
        level, span = 0, 1
        while (batch_id + 1) % (span * MERGED) == 0:
            parts = [folder(level, batch_id - k * span) for k in range(MERGED)]
            merged = batch.sparkSession.read.schema(batch.schema).parquet(*parts)
            level, span = level + 1, span * MERGED
            latest_per_key(merged, keys, order).write.mode("overwrite").parquet(folder(level, batch_id))

    return write


def delta_folders(batches: int) -> list[tuple[int, int]]:
    """(level, last batch) of the fewest deltas that together hold the first ``batches``."""
    found, done, level = [], 0, 0
    while MERGED ** (level + 1) <= batches:
        level += 1
    while done < batches:
        while done + MERGED**level > batches:
            level -= 1
        done += MERGED**level
        found.append((level, done - 1))
    return found


def read_upserted(spark: SparkSession, root: str, schema: str, keys: list[str], order: list[str]) -> DataFrame:
    """The table behind an upserted stream: newest row per key over its merged deltas."""
    deltas = spark.read.schema(f"{schema}, level int, last bigint").parquet(os.path.join(root, "deltas"))
    newest = spark.read.schema("level int, last bigint").parquet(os.path.join(root, "deltas")).agg(F.max("last")).first()[0]
    parts = [F.lit(False)] + [(F.col("level") == k) & (F.col("last") == n) for k, n in delta_folders(-1 if newest is None else newest + 1)]
    return latest_per_key(deltas.filter(reduce(Column.__or__, parts)).drop("level", "last"), keys, order)


# Keyed recompute -------------------------------------------------------------


class KeyedRecompute:
    """Re-run a batch job per micro-batch for the keys the batch touched.

    ``compute`` maps a dict of log name to batch DataFrame (the landed history of the
    touched keys) to the job's result, which must carry the key column ``key``.
    """

    def __init__(self, spark: SparkSession, root: str, logs: list[str], compute: Callable[[dict[str, DataFrame]], DataFrame],
                 result_schema: str, key: str = "key"):
        self.spark = spark
        self.root = root
        self.logs = logs
        self.compute = compute
        self.result_schema = result_schema
        self.key = key

    def landed(self, name: str) -> DataFrame:
        """Every row of log ``name`` landed so far (copies included)."""
        return _read_parts(self.spark, os.path.join(self.root, "landing", name), TABLE_SCHEMAS[name])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Land the batch, then recompute the games it touched."""
        for name in self.logs:
            cols = [c.split()[0] for c in TABLE_SCHEMAS[name].split(", ")]
            rows = batch.filter(F.col("_log") == name).select(*cols)
            rows.write.mode("overwrite").parquet(os.path.join(self.root, "landing", name, f"batch={batch_id}"))
        touched = None
        for name in self.logs:
            part = _read_parts(
                self.spark, os.path.join(self.root, "landing", name, f"batch={batch_id}"), TABLE_SCHEMAS[name]
            ).select(self.key)
            touched = part if touched is None else touched.unionByName(part)
        touched = touched.distinct()
        touched.write.mode("overwrite").parquet(os.path.join(self.root, "touched", f"batch={batch_id}"))
        touched = self.spark.read.parquet(os.path.join(self.root, "touched", f"batch={batch_id}"))
        history = {n: self.landed(n).join(touched, self.key, "left_semi") for n in self.logs}
        result = self.compute(history)
        result.write.mode("overwrite").parquet(os.path.join(self.root, "results", f"batch={batch_id}"))

    def published(self) -> DataFrame:
        """For each key, the result of the newest batch that touched it."""
        touched = self.spark.read.parquet(os.path.join(self.root, "touched"))
        newest = touched.groupBy(self.key).agg(F.max("batch").alias("batch"))
        results = self.spark.read.schema(self.result_schema + ", batch int").parquet(os.path.join(self.root, "results"))
        return results.join(newest, [self.key, "batch"], "left_semi").drop("batch")
