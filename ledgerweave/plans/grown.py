"""Tables that grow batch by batch, and stay right when batches fail, repeat or run at the same time.

The rows of every append go to a folder of their own, which no later append changes. Then a
numbered file in the table's log names that folder. Readers trust only what the log names, so
rows of a run that stopped half-way are never seen. Only one writer can make the log file of a
number: another one that was at work at the same time looks at the table again and starts over.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# A part may be a function of the parts that are written before it.
Parts = dict[str, DataFrame | Callable[[Callable[[str], DataFrame]], DataFrame]]
WRITE_THREADS = 4


def parallel(tasks: Iterable[Callable[[], None]]) -> None:
    """Runs independent writes as concurrent Spark jobs, so that small tables do not leave the
    cluster idle between jobs. The first failure is raised."""
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        for done in [pool.submit(task) for task in tasks]:
            done.result()


class GrownTable:
    """The table at ``path``. Rows may come in several named parts, which are added together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _hadoop(self, *parts: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *parts]))

    def log(self) -> list[dict]:
        """All commits in order: the key of the append, its folder, and whether it replaced everything."""
        pattern = self._hadoop("log", "*.json")
        fs = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = []
        for path in sorted(status.getPath().toString() for status in fs.globStatus(pattern) or []):
            stream = fs.open(self.spark._jvm.org.apache.hadoop.fs.Path(path))
            try:
                found.append(json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
            finally:
                stream.close()
        return found

    def _commit(self, number: int, entry: dict) -> bool:
        """Whether this writer was the first to make the log file of that number. The file is renamed
        into place when it is complete; an existing one is never overwritten."""
        jvm = self.spark._jvm
        ready, final = self._hadoop("log", f"_{uuid.uuid4().hex}"), self._hadoop("log", f"{number:010d}.json")
        conf = self.spark._jsc.hadoopConfiguration()
        out = ready.getFileSystem(conf).create(ready, False)
        out.write(bytearray(json.dumps(entry).encode()))
        out.close()
        never_overwrite = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), conf).rename(ready, final, never_overwrite)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
                raise
            return False
        return True

    def _folders(self, log: list[dict], without: str | None = None) -> list[str]:
        live: dict[str, str] = {}
        for entry in log:
            if entry["alone"]:
                live.clear()
            live[entry["key"]] = entry["folder"]
        live.pop(without, None)
        return list(live.values())

    def _read(self, folders: list[str], part: str) -> DataFrame | None:
        return self.spark.read.parquet(*(f"{self.path}/{folder}/{part}" for folder in folders)) if folders else None

    def read(self, part: str = "rows") -> DataFrame | None:
        """All rows that were appended, or None before the first append."""
        return self._read(self._folders(self.log()), part)

    def append(self, key: str, make: Callable[[Callable[[str], DataFrame | None]], Parts | None], alone: bool = False) -> None:
        """Adds the parts that ``make`` returns; it is given a function that reads the other rows.

        An earlier append of the same key is replaced, with ``alone`` all others are too. If
        another writer commits meanwhile, ``make`` is called again and sees the new rows. If it
        returns None, nothing is added.
        """
        while True:
            log = self.log()
            others = self._folders(log, without=key)
            parts = make(lambda part="rows": self._read(others, part))
            if parts is None:
                return
            folder = f"data/{uuid.uuid4().hex}"
            write = lambda name, rows: rows.write.parquet(f"{self.path}/{folder}/{name}")
            parallel([lambda name=name, rows=rows: write(name, rows) for name, rows in parts.items() if isinstance(rows, DataFrame)])
            parallel([lambda name=name, derive=derive: write(name, derive(lambda part: self._read([folder], part)))
                      for name, derive in parts.items() if not isinstance(derive, DataFrame)])
            if self._commit(len(log), {"key": key, "folder": folder, "alone": alone}):
                return
