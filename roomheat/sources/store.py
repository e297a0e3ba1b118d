"""Tables whose rows are replaced or added all at once.

A table is a set of folders, and an index names those that count. A batch writes its rows to new folders first. Then one small file, the next version
of the index, names them all at once. What a crash leaves half done is in no index,
so readers never see it and the batch is simply written again. Merging works the
same way: rows are copied to new folders, and one version puts these in place of
the old ones.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX = "_index"
#: Versions of the index that stay, for readers that are just opening one.
KEPT_VERSIONS = 20
FILE_BYTES = 128 << 20
FRESH, MERGED = "batch", "merged"

#: Everything below these paths was written by this process; nothing else is ever removed.
_made: set[str] = set()
#: Of these, folders and versions that no index names any more.
_replaced: dict[str, list[str]] = {}


class TableStore:
    """Tables below ``path``, each a set of folders named in the index."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._files = self._at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path("%s/%s" % (self.path, name) if name else self.path)

    def _versions(self) -> list[int]:
        if not self._files.exists(self._at(INDEX)):
            return []
        names = [f.getPath().getName() for f in self._files.listStatus(self._at(INDEX))]
        return sorted(int(n.removesuffix(".json")) for n in names
                      if n.endswith(".json") and not n.startswith("."))

    def _newest(self) -> tuple[int, dict]:
        """The greatest version number in use, and the newest index that is complete."""
        versions = self._versions()
        for version in reversed(versions):
            stream = self._files.open(self._at("%s/%010d.json" % (INDEX, version)))
            try:
                text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            if text.endswith("}\n"):
                return versions[-1], json.loads(text)
        return (versions or [0])[-1], {"batches": 0, "runs": {}, "topics": [], "folders": {}}

    def index(self) -> dict:
        """How many ``batches`` are finished, the last of each of the ``runs``, and all folders."""
        return self._newest()[1]

    def change(self, edit: Callable[[dict], None]) -> None:
        """Make the index with ``edit`` applied the newest; another writer's version is kept."""
        while True:
            version, index = self._newest()
            edit(index)
            name = "%s/%010d.json" % (INDEX, version + 1)
            try:
                out = self._files.create(self._at(name), False)
            except Py4JJavaError as error:
                if "AlreadyExists" in str(error.java_exception) and version < self._versions()[-1]:
                    continue
                raise
            out.write(bytearray((json.dumps(index) + "\n").encode()))
            out.close()
            self._remember(name)
            old = "%s/%s/%010d.json" % (self.path, INDEX, version + 1 - KEPT_VERSIONS)
            self._remove([old])
            return

    def _remember(self, name: str) -> None:
        _made.add("%s/%s" % (self.path, name))

    def _remove(self, paths: list[str]) -> None:
        for path in paths:
            if path in _made:
                self._files.delete(self._jvm.org.apache.hadoop.fs.Path(path), True)
                _made.discard(path)

    def write(self, rows: DataFrame, table: str, kind: str = FRESH) -> str:
        """Store ``rows`` in a new folder, which counts once the index names it."""
        name = "%s/%s-%s" % (table, kind, uuid.uuid4().hex)
        self._remember(name)
        rows.write.parquet("%s/%s" % (self.path, name))
        return name

    def write_days(self, rows: DataFrame, table: str) -> list[str]:
        """Store ``rows`` in new folders, one for each value of their column ``day``."""
        name = "%s/%s-%s" % (table, MERGED, uuid.uuid4().hex)
        rows.withColumn("of", F.col("day")).write.partitionBy("of").parquet(
            "%s/%s" % (self.path, name))
        days = ["%s/%s" % (name, f.getPath().getName())
                for f in self._files.listStatus(self._at(name)) if f.isDirectory()]
        for day in days:
            self._remember(day)
        return days

    def read(self, table: str, folders: list[str] | None = None) -> DataFrame:
        """All rows of ``table``, or of some of its ``folders``."""
        folders = self.index()["folders"].get(table, []) if folders is None else folders
        if not folders:
            raise ValueError("no finished batch in %s" % self.path)
        return self.spark.read.parquet(*["%s/%s" % (self.path, f) for f in folders])

    def size(self, folder: str) -> int:
        return self._files.getContentSummary(self._at(folder)).getLength()

    def finish(self, number: int, run: str, batch_id: int, folders: dict[str, str],
               topic: str | None = None) -> None:
        """Let batch ``number`` count, which is ``batch_id`` to the checkpoint ``run``."""
        def add(index: dict) -> None:
            if index["batches"] != number:
                raise RuntimeError("another stream is writing to %s" % self.path)
            index["batches"] += 1
            index["runs"][run] = batch_id
            index["topics"] = sorted({*index["topics"], *([topic] if topic else [])})
            for table, folder in folders.items():
                index["folders"].setdefault(table, []).append(folder)

        self.change(add)

    def replace(self, tables: dict[str, list[str]]) -> None:
        """Let each table be the folders given for it, all at once.

        What the tables were before is removed the next time.
        """
        self.remove_replaced()
        before: list[str] = []

        def swap(index: dict) -> None:
            before[:] = [f for table in tables for f in index["folders"].get(table, [])]
            index["folders"].update(tables)

        self.change(swap)
        _replaced.setdefault(self.path, []).extend("%s/%s" % (self.path, f) for f in before)

    def merge(self, daily: tuple[str, ...] = (), everything: bool = False,
              file_bytes: int = FILE_BYTES,
              combine: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
        """Put the rows of many small folders into few files.

        Takes the batches that no merge has taken yet. With ``everything``, earlier
        merges that left small files, or more than one folder for a day, are taken too.
        Tables named in ``daily`` get a folder for each value of their column ``day``. No
        file gets much larger than ``file_bytes``. ``combine`` may shrink a table's rows
        on the way, if readers can't tell the difference.
        """
        for table, folders in self.index()["folders"].items():
            taken = [f for f in folders if "/%s-" % FRESH in f]
            if everything:
                merged = [f for f in folders if f not in taken]
                if table in daily:
                    days = Counter(day_of(f) for f in merged)
                    if taken:
                        fresh = self.read(table, taken).select("day").distinct().collect()
                        days.update(str(r.day) for r in fresh)
                    taken += [f for f in merged if days[day_of(f)] > 1]
                else:
                    small = [f for f in merged if self.size(f) < file_bytes]
                    taken += small if taken or len(small) > 1 else []
            if not taken:
                continue
            rows, size = self.read(table, taken), sum(map(self.size, taken))
            rows = (combine or {}).get(table, lambda rows: rows)(rows)
            if table in daily:
                made = self.write_days(by_day(rows, size, file_bytes), table)
            else:
                made = [self.write(rows.repartition(size // file_bytes + 1), table, MERGED)]

            def replace(index: dict) -> None:
                left = [f for f in index["folders"][table] if f not in taken]
                index["folders"][table] = left + made

            self.change(replace)
            _replaced.setdefault(self.path, []).extend("%s/%s" % (self.path, f) for f in taken)

    def remove_replaced(self) -> None:
        """Remove the folders that merges have replaced, if this process made them.

        Readers that still use them fail, so leave them some time. Those of earlier
        processes stay, unread.
        """
        self._remove(_replaced.pop(self.path, []))


def day_of(folder: str) -> str:
    return folder.rpartition("/of=")[2]


def by_day(rows: DataFrame, size: int, file_bytes: int) -> DataFrame:
    """``rows`` dealt so that each day is one file, or several of about ``file_bytes``."""
    counts = rows.groupBy("day").agg(F.count("*").alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 1
    pieces = counts.select("day", F.ceil(F.col("_n") * (size / total / file_bytes)).alias("_pieces"))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    piece = F.pmod(F.xxhash64("partition", "offset"), F.col("_pieces"))
    return (rows.join(F.broadcast(pieces), "day").withColumn("_piece", piece)
            .repartition(tasks, "day", "_piece").drop("_pieces", "_piece"))
