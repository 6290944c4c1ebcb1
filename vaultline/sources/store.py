"""A directory of Parquet tables: the warehouse's storage.

Each write of a table goes to a data folder of its own.  A small version file,
put in place by one rename after the data is complete, lists the folders that
make up the table from then on, and readers follow only the newest one.  So a
write that stops at any point, even while Spark moves its files into place,
leaves the table as it was, and a table can be replaced by a frame that reads
it.  One writer per table is assumed.

While Spark writes a folder it also observes its number of rows, the NULLs of
each column and the greatest value of each date column.  They stand in the
version file, so row counts, not-null checks and high-water marks need no scan.

A write can name the batch that it loads.  ``holds`` tells whether a table has a
batch, and ``undo`` brings back what the table held before it.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from vaultline import LOW_DATE


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_load_id() -> str:
    """Sortable, unique name for one write."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate data.

    It is ``spark.checkpoint.dir`` when the session names one.  Only a local
    session without that setting gets a fresh temporary folder, which also
    becomes its checkpoint directory.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="vaultline-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job's warehouse under the shared folder."""
    return f"{shared_dir(spark)}/vaultline/{label}-{new_load_id()}"


@dataclass(frozen=True)
class Part:
    """One data folder of a table, and what was observed while it was written."""

    folder: str
    batch: str = ""
    label: str = ""
    rows: int = 0
    nulls: dict[str, int] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Version:
    """A table's schema, the folders that make it up, and the number of the version that it came from."""

    schema: StructType
    parts: list[Part]
    base: int = -1


class TableStore:
    """Named Parquet tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()
        self._met: dict[str, tuple[int, Version]] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _version_path(self, name: str, number: int) -> str:
        return f"{self.path(name)}/_versions/{number:08d}"

    def _newest(self, name: str) -> int:
        """Number of the table's newest version, or -1.  Only versions newer than the last one met are looked for."""
        number = self._met.get(name, (-1, None))[0]
        if number < 0:
            hpath, fs = _hadoop_path(self.spark, f"{self.path(name)}/_versions")
            names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
            return max((int(x) for x in names if x.isdigit()), default=-1)
        while True:
            hpath, fs = _hadoop_path(self.spark, self._version_path(name, number + 1))
            if not fs.exists(hpath):
                return number
            number += 1

    def _read_version(self, name: str, number: int) -> Version:
        hpath, fs = _hadoop_path(self.spark, self._version_path(name, number))
        stream = fs.open(hpath)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        entry = json.loads(text)
        return Version(StructType.fromJson(entry["schema"]), [Part(**part) for part in entry["parts"]], entry["base"])

    def version(self, name: str) -> Version | None:
        """What the table is made of now, or None when no write of it was ever completed."""
        newest = self._newest(name)
        if newest >= 0 and self._met.get(name, (-1, None))[0] != newest:
            self._met[name] = (newest, self._read_version(name, newest))
        return self._met[name][1] if newest >= 0 else None

    def _publish(self, name: str, version: Version) -> None:
        """Makes ``version`` the table's content, by one rename."""
        number = self._newest(name) + 1
        draft, fs = _hadoop_path(self.spark, f"{self.path(name)}/_versions/draft-{new_load_id()}")
        stream = fs.create(draft)
        stream.write(json.dumps({"schema": version.schema.jsonValue(), "parts": [asdict(p) for p in version.parts],
                                 "base": version.base}).encode())
        stream.close()
        final, _ = _hadoop_path(self.spark, self._version_path(name, number))
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another writer changed table {name}")
        self._met[name] = (number, version)

    def _write(self, name: str, df: DataFrame, batch: str, label: str = "") -> Part:
        folder, seen = new_load_id(), Observation()
        columns = [f.name for f in df.schema.fields]
        dates = [f.name for f in df.schema.fields if isinstance(f.dataType, DateType)]
        quoted = {c: F.col("`" + c.replace("`", "``") + "`") for c in columns}
        measures = [F.count(F.lit(1)).alias("rows"), *[F.count_if(quoted[c].isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
                    *[F.max(quoted[c]).cast("string").alias(f"m{i}") for i, c in enumerate(dates)]]
        self._made.add(f"{self.path(name)}/{folder}")
        # Hash keys are hexadecimal text, which zstd halves and Spark's default codec does not.
        df.observe(seen, *measures).write.mode("errorifexists").option("compression", "zstd").parquet(f"{self.path(name)}/{folder}")
        found = seen.get
        return Part(folder, batch, label, found["rows"], {c: found[f"n{i}"] for i, c in enumerate(columns)},
                    {c: found[f"m{i}"] for i, c in enumerate(dates) if found[f"m{i}"] is not None})

    def read_parts(self, name: str, schema: StructType, parts: Iterable[Part]) -> DataFrame:
        """The rows of some of a table's folders; columns that a folder lacks are NULL."""
        paths = [f"{self.path(name)}/{p.folder}" for p in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, name: str) -> DataFrame:
        found = self.find(name)
        if found is None:
            raise LookupError(f"table {name} was never written to {self.root}")
        return found

    def find(self, name: str) -> DataFrame | None:
        """The table, or None when no write of it was ever completed."""
        version = self.version(name)
        return self.read_parts(name, version.schema, version.parts) if version else None

    def exists(self, name: str) -> bool:
        return self._newest(name) >= 0

    def holds(self, name: str, batch: str) -> bool:
        """Whether the named batch is part of the table."""
        version = self.version(name)
        return bool(batch and version and any(p.batch == batch for p in version.parts))

    def row_count(self, name: str) -> int:
        """The table's number of rows, from what its writes observed."""
        return sum(p.rows for p in self.version(name).parts)

    def null_count(self, name: str, column: str) -> int:
        """How many of the table's rows are NULL in ``column``, from what its writes observed."""
        return sum(p.nulls.get(column, p.rows) for p in self.version(name).parts)

    def mark(self, name: str, column: str) -> dt.date:
        """Greatest value of a date column, from what the table's writes observed; 1900-01-01 if there is none."""
        found = [p.marks[column] for p in self.version(name).parts if column in p.marks]
        return dt.date.fromisoformat(max(found, default=LOW_DATE))

    def change(self, name: str, frames: Iterable[tuple[DataFrame, str]], batch: str = "",
               drops: Callable[[Part], bool] = lambda part: False, schema: StructType | None = None) -> DataFrame:
        """Adds labelled frames to a table and takes the parts that ``drops`` names out of it, at once.

        The frames may be computed from the table.  Returns exactly the rows
        added: the returned frame reads its own files, so it does not change
        when the table grows.  The table takes ``schema``, if one is given.
        """
        frames = list(frames)
        version = self.version(name)
        added = [self._write(name, df, batch, label) for df, label in frames]
        schema = schema or (version.schema if version else StructType.fromJson(frames[0][0].schema.jsonValue()))
        kept = [p for p in version.parts if not drops(p)] if version else []
        self._publish(name, Version(schema, kept + added, self._newest(name)))
        return self.read_parts(name, schema, added)

    def append(self, name: str, delta: DataFrame, batch: str = "", follow_schema: bool = False) -> DataFrame:
        """Appends ``delta``; returns exactly the rows appended.

        Rows appended earlier for the same named batch are replaced.  With
        ``follow_schema`` the table takes the columns of ``delta``: a new one is
        NULL in the rows stored before, which stay as they are.
        """
        return self.change(name, [(delta, "")], batch, lambda p: bool(batch) and p.batch == batch,
                           delta.schema if follow_schema else None)

    def replace(self, name: str, df: DataFrame, batch: str = "") -> DataFrame:
        """Replaces the table with ``df``, which may read the table, and returns the stored table."""
        return self.change(name, [(df, "")], batch, lambda p: True, df.schema)

    def undo(self, name: str, batch: str) -> None:
        """Gives the table the content that it had before ``batch``; a table without that batch stays as it is.

        Batches that came later have to be undone first.
        """
        if not self.holds(name, batch):
            return
        earlier, later = self.version(name), set()
        while any(p.batch == batch for p in earlier.parts):
            later |= {p.batch for p in earlier.parts}
            if earlier.base < 0:
                raise LookupError(f"table {name} had no content before batch {batch}")
            earlier = self._read_version(name, earlier.base)
        later -= {batch, *(p.batch for p in earlier.parts)}
        if later:
            raise ValueError(f"undo {sorted(later)} first: loaded into {name} after {batch}")
        for part in earlier.parts:
            hpath, fs = _hadoop_path(self.spark, f"{self.path(name)}/{part.folder}")
            if not fs.exists(hpath):
                raise LookupError(f"what {name} held before batch {batch} was removed")
        self._publish(name, earlier)

    def free_replaced(self, name: str, keep: dt.timedelta = dt.timedelta(0)) -> list[str]:
        """Removes data folders that the table has not used for longer than ``keep``.

        Only folders that this object wrote are removed.  Returns the paths of
        other unused ones (of earlier runs, or of writes that stopped), for
        their owner to delete.
        """
        newest = self._newest(name)
        if newest < 0:
            return []
        until = dt.datetime.now(dt.timezone.utc).timestamp() - keep.total_seconds()
        used = {p.folder for p in self.version(name).parts}
        for number in range(newest, 0, -1):
            hpath, fs = _hadoop_path(self.spark, self._version_path(name, number))
            if fs.getFileStatus(hpath).getModificationTime() / 1000 <= until:
                break
            used |= {p.folder for p in self._read_version(name, number - 1).parts}
        root, fs = _hadoop_path(self.spark, self.path(name))
        left = []
        for status in fs.listStatus(root):
            folder = status.getPath().getName()
            path = f"{self.path(name)}/{folder}"
            if folder == "_versions" or folder in used:
                continue
            if path in self._made:
                fs.delete(status.getPath(), True)
                self._made.discard(path)
            else:
                left.append(path)
        return left

    def stored_rows(self, name: str) -> int:
        """Rows in all data folders that the table still has in storage, current or not."""
        root, fs = _hadoop_path(self.spark, self.path(name))
        folders = [s.getPath().getName() for s in fs.listStatus(root)]
        paths = [f"{self.path(name)}/{x}" for x in folders if x != "_versions"]
        return self.spark.read.schema(self.version(name).schema).parquet(*paths).count() if paths else 0
