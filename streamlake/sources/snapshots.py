"""Tables that are written together, batch by batch, and read through one list of live files.

A batch, of a running stream or of a repeated job, writes its rows to new files and then commits, in a single file, the list of
all files that are live after it, for all tables at once. The next batch starts from
that list, so it never searches the folders of earlier batches:

* a batch that fails leaves files that no list names, and its retry starts afresh;
* a batch that was committed before a restart is not applied again;
* once an hour of a table has more than ``merge_at`` files, the commit merges them into
  one and drops superseded rows. A batch so opens a bounded number of files for every
  hour it reaches back, however long the stream has run;
* ``compact`` merges the small files of tables that are only appended to, by size.

Rows carry the id of their batch, and of rows with equal keys the newest counts. A
folder of tables belongs to one job, and to one checkpoint of a stream. Files that are no longer live stay
until the folder's owner removes them, so that readers of an older list can finish.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlake.functions.timecols import bucket, utc_date
from streamlake.sources.lake import read_existing

BATCH = "batch_id"
HOUR = "hour"
MERGE_AT = 8
FILE_BYTES = 128 << 20
MERGED = "merged-"      # marks the folders of files that compaction wrote
LIVE = "name string, hour bigint, batch bigint, file string"


def hour_of(ts) -> F.Column:
    return bucket(F.col(ts) if isinstance(ts, str) else ts, 3600)


@dataclass(frozen=True)
class Table:
    """``time`` names the column whose UTC date and hour part the table; without it, the table has one part.

    Rows with a false ``valid`` column withdraw their key. ``keep_hours`` before the newest hour stay live.
    A part holds ``part_hours``, and files are merged within parts.
    """

    columns: str
    time: str | None = None
    key: str | None = None
    keep_hours: int | None = None
    part_hours: int = 1

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(f"{self.columns}, {BATCH} bigint, date date, {HOUR} bigint")


class Snapshots:
    def __init__(self, spark: SparkSession, root: str, tables: dict[str, Table], merge_at: int = MERGE_AT):
        self.spark, self.root, self.tables, self.merge_at = spark, root, tables, merge_at
        self.batch_id: int | None = None
        self.live: list[tuple] | None = None
        self.settled = False        # whether ``live`` is what this object has committed last

    def committed(self, batch_id: int) -> list[tuple] | None:
        found = read_existing(self.spark, f"{self.root}/commits/commit={batch_id}", T.StructType.fromDDL(LIVE))
        return [tuple(r) for r in found.collect()] if found is not None and found.inputFiles() else None

    def begin(self, batch_id: int) -> bool:
        """Take up the tables as the batch before left them; False if this batch is committed already."""
        self.batch_id, self.settled = batch_id, False
        self.live = self.committed(batch_id)
        if self.live is not None:
            return False
        self.live = self.committed(batch_id - 1) if batch_id else []
        if self.live is None:
            raise RuntimeError(f"{self.root} holds no tables of batch {batch_id - 1}; does it belong to this checkpoint?")
        return True

    def begin_next(self) -> None:
        """Take up the newest tables for a batch of their own, for jobs whose batches have no ids.

        After a commit of its own, a job goes on from the list it has just written."""
        if self.settled and self.committed(self.batch_id + 1) is None:
            self.batch_id, self.settled = self.batch_id + 1, False
            return
        self.live = None
        self.open_newest()
        self.begin(0 if self.live is None else self.batch_id + 1)

    def open_newest(self) -> None:
        """Take up the newest committed tables, for reading."""
        found = read_existing(self.spark, f"{self.root}/commits", T.StructType.fromDDL(LIVE)) if self.live is None else None
        if found is not None:
            self.batch_id = max(int(re.search(r"/commit=(\d+)/", file)[1]) for file in found.inputFiles())
            self.live = self.committed(self.batch_id)

    def frame(self, name: str, files: list[str]) -> DataFrame:
        schema = self.tables[name].schema
        return self.opened(name, files).select(*schema.names) if files else self.spark.createDataFrame([], schema)

    def opened(self, name: str, files: list[str]) -> DataFrame:
        return self.spark.read.schema(self.tables[name].schema).option("basePath", f"{self.root}/{name}").parquet(*files)

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` into the table and read them back."""
        return self.frame(name, self.put(name, rows.withColumn(BATCH, F.lit(self.batch_id).cast("bigint"))))

    def put(self, name: str, rows: DataFrame, kind: str = "") -> list[str]:
        files = self.write(name, rows, kind)
        self.enlist(name, files)
        return files

    def write(self, name: str, rows: DataFrame, kind: str = "") -> list[str]:
        """Write files that no list names yet; several threads may do so at once."""
        table = self.tables[name]
        written = T.StructType.fromDDL(table.columns).names
        parts = ([utc_date(F.col(table.time)).alias("date"), (hour_of(table.time) - F.pmod(hour_of(table.time), F.lit(table.part_hours))).alias(HOUR)] if table.time
                 else [F.lit("1970-01-01").cast("date").alias("date"), F.lit(0).cast("bigint").alias(HOUR)])
        path = f"{self.root}/{name}/written={kind}{self.batch_id}-{uuid.uuid4().hex}"
        placed = rows.select(*written, BATCH, *parts)
        (placed if kind == MERGED else placed.hint("rebalance", HOUR)).write.partitionBy("date", HOUR).parquet(path)
        return list(self.spark.read.schema(table.schema).parquet(path).inputFiles())

    def enlist(self, name: str, files: list[str]) -> None:
        """Let ``files`` become live with this batch."""
        self.live += [(name, int(re.search(rf"/{HOUR}=(-?\d+)/", file)[1]), self.batch_id, file) for file in files]

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` in place of all the table held."""
        self.live = [f for f in self.live if f[0] != name]
        return self.add(name, rows)

    def read(self, name: str, lo: int | None = None, hi: int | None = None, before: bool = False) -> DataFrame:
        """Live rows of the hours from ``lo`` to ``hi``; with ``before``, only those of earlier batches."""
        self.open_newest()
        return self.frame(name, [file for of, hour, batch, file in self.live or [] if of == name
                                 and (lo is None or hour + self.tables[name].part_hours > lo) and (hi is None or hour <= hi) and not (before and batch == self.batch_id)])

    def newest(self, name: str, rows: DataFrame) -> DataFrame:
        table = self.tables[name]
        if table.key:
            order = Window.partitionBy(table.key).orderBy(F.col(BATCH).desc())
            rows = rows.withColumn("_nth", F.row_number().over(order)).where("_nth = 1").drop("_nth")
        return rows.where("valid") if "valid" in rows.columns else rows

    def current(self, name: str, lo: int | None = None, before: bool = False) -> DataFrame:
        """The newest row of each key, unless it was withdrawn."""
        return self.newest(name, self.read(name, lo, before=before))

    def files(self, name: str) -> Counter:
        """How many files a reader opens, by the first hour of each part."""
        self.open_newest()
        return Counter(hour for of, hour, *_ in self.live or [] if of == name)

    def compact(self, name: str, file_bytes: int = FILE_BYTES) -> None:
        """Merge small files, as a batch of its own; only for tables without keys.

        A part with less than ``file_bytes`` gets a single file. Of larger parts, files under
        half that size are merged into files of about ``file_bytes`` or more. Parts
        that got no rows since they were last merged stay as they are. Readers go on with the old
        files until the merged ones are committed, so a job stopped midway changes nothing.
        """
        self.begin_next()
        live = [(hour, file) for of, hour, _, file in self.live if of == name]
        grown = {hour for hour, file in live if f"/written={MERGED}" not in file}
        files = [file for hour, file in live if hour in grown]
        if not files:
            return
        held = self.opened(name, files).select(HOUR, F.col("_metadata.file_path"), F.col("_metadata.file_size")).distinct().collect()
        listed = {file.rpartition("/written=")[2]: file for file in files}        # the two spell a path's beginning differently
        total, small = Counter(), defaultdict(dict)
        for hour, _, size in held:
            total[hour] += size
        for hour, file, size in held:
            if total[hour] < file_bytes or size * 2 < file_bytes:
                small[hour][listed[file.rpartition("/written=")[2]]] = size
        slots = {hour: max(1, sum(sizes.values()) // file_bytes) for hour, sizes in small.items() if len(sizes) > 1}
        if not slots:
            return
        gone = {file for hour in slots for file in small[hour]}
        rows, self.live = self.frame(name, sorted(gone)), [f for f in self.live if f[3] not in gone]
        parts = self.spark.createDataFrame(list(slots.items()), f"{HOUR} bigint, slots bigint")
        spread = F.pmod(F.xxhash64(*T.StructType.fromDDL(self.tables[name].columns).names), F.col("slots"))
        self.put(name, rows.join(F.broadcast(parts), HOUR).repartition(sum(slots.values()), HOUR, spread), MERGED)
        self.commit()

    def commit(self) -> None:
        """Merge crowded hours, let expired ones go and make this batch's files live, all at once."""
        for name, table in self.tables.items():
            hours = Counter(hour for of, hour, *_ in self.live if of == name)
            if table.keep_hours is not None and hours:
                oldest = max(hours) - table.keep_hours
                self.live = [f for f in self.live if f[0] != name or f[1] >= oldest]
            crowded = {hour for hour, files in hours.items() if files > self.merge_at}
            merged = [f for f in self.live if f[0] == name and f[1] in crowded]
            if merged:
                self.live = [f for f in self.live if f not in set(merged)]
                self.put(name, self.newest(name, self.frame(name, [f[3] for f in merged])))
        self.spark.createDataFrame(self.live, LIVE).coalesce(1).write.mode("append").parquet(f"{self.root}/commits/commit={self.batch_id}")
        self.settled = True


def once_per_batch(tables: Snapshots, apply: Callable[[], None], batch_id: int) -> None:
    """Run ``apply`` between the start and the commit of a batch, unless the batch is committed already."""
    if tables.begin(batch_id):
        apply()
        tables.commit()
