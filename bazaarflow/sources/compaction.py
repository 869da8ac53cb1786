"""Merging the many small files of a result table into few sorted ones, while streams and readers go on.

Merged rows are written to a new folder and become visible in one step, by a small file that is
renamed into place. Run one compaction of a table at a time. Nothing that a reader may still use is
removed: ``replaced_paths`` lists what later compactions made superfluous.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarflow.sources.result_tables import COMPACTED, compactions, file_system, read_compaction, stored_rows, table_rows

TARGET_BYTES = 128 << 20


def _file_sizes(spark: SparkSession, folder: str) -> list[int]:
    fs, found = file_system(spark, folder)
    return [status.getLen() for status in fs.listStatus(found) if status.getPath().getName().endswith(".parquet")]


def _stored_bytes(rows: DataFrame) -> int:
    """The size of all files that ``rows`` come from."""
    files = rows.select("_metadata.file_path", "_metadata.file_size").distinct()
    return files.agg(F.coalesce(F.sum("file_size"), F.lit(0))).first()[0]


def _write_sorted(rows: DataFrame, folder: str, sort_by: list[str], files: int, target_bytes: int) -> str:
    """Write ``rows`` in order over at most ``files`` files, of which at most one is smaller than half
    the target; returns the folder inside ``folder``. Fewer files are tried until that holds."""
    spark = rows.sparkSession
    ties = [c for c in rows.columns if c not in sort_by]  # rows of one moment may fill several files
    while True:
        path = os.path.join(folder, uuid.uuid4().hex)
        rows.repartitionByRange(files, *sort_by, *ties).sortWithinPartitions(*sort_by).write.parquet(path)
        sizes = _file_sizes(spark, path)
        if files == 1 or sum(2 * size < target_bytes for size in sizes) <= 1:
            return path
        fs, attempt = file_system(spark, path)
        fs.delete(attempt, True)
        files = max(1, min(files - 1, sum(sizes) // target_bytes))


def compact_table(spark: SparkSession, path: str, schema: T.StructType, sort_by: list[str], target_bytes: int = TARGET_BYTES) -> int:
    """Merge all rows stored so far, in the order of ``sort_by`` from file to file; returns their number.

    Micro-batches that arrive meanwhile stay as they are until the next compaction. If the row counts
    before and after differ, nothing is published and an error is raised.
    """
    published = compactions(spark, path)
    through = read_compaction(spark, published[-1])["through"] if published else {}
    merged, batches = stored_rows(spark, path, schema)  # both list their files once, here
    latest = {r["writer"]: r["last"] for r in batches.groupBy("writer").agg(F.max("batch_id").alias("last")).collect()}
    rows = table_rows(merged, batches)
    if published and not latest:
        return rows.count()

    size = sum(_stored_bytes(part) for part in (merged, batches) if part is not None)
    folder = os.path.join(path, COMPACTED)
    written = _write_sorted(rows, folder, sort_by, max(1, size // target_bytes), target_bytes)
    before, after = rows.count(), spark.read.parquet(written).count()
    if before != after:
        raise RuntimeError(f"{path}: {before} rows before compaction, {after} after")

    number = 1 + int(os.path.basename(published[-1])[:-5]) if published else 1
    fs, draft = file_system(spark, os.path.join(folder, f"{uuid.uuid4().hex}.draft"))
    stream = fs.create(draft, False)
    stream.writeBytes(json.dumps({"rows": os.path.basename(written), "through": through | latest}))
    stream.close()
    _, final = file_system(spark, os.path.join(folder, f"{number:012d}.json"))
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"{path}: another compaction came first")
    return after


def replaced_paths(spark: SparkSession, path: str) -> list[str]:
    """Folders that only readers from before the last compaction may still use: micro-batches and
    merged rows that it replaced. Remove them once such readers are done."""
    published = compactions(spark, path)
    if not published:
        return []
    last = read_compaction(spark, published[-1])
    found = [os.path.join(path, COMPACTED, read_compaction(spark, file)["rows"]) for file in published[:-1]]
    for writer, batch_id in last["through"].items():
        fs, folder = file_system(spark, os.path.join(path, f"writer={writer}"))
        names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
        found += [os.path.join(path, f"writer={writer}", n) for n in names if n.startswith("batch_id=") and int(n[9:]) <= batch_id]
    fs, _ = file_system(spark, path)
    return sorted(p for p in found if fs.exists(file_system(spark, p)[1]))
