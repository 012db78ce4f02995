"""Publishing tables so readers never see a half-written one.

A published table is a set of immutable versions under ``<root>/<name>/``.
Each write goes to a fresh version folder; only after Spark has committed it
is a marker written, in a folder of its own under ``<root>/_published``, so
jobs that publish at the same time cannot disturb each other. Readers take the
newest marker, so at every moment a table is either its previous complete
version or its new complete version. Tables that belong together share one
marker file and switch in the same moment. A job that stops mid-write leaves an
unmarked folder that no reader ever sees, and re-running the job simply
writes a new version. Nothing is deleted.

A version can also go on from the one before it: it then holds only further
rows, and its marker names the earlier folders and a condition on the rows of
theirs that no longer count.

Only the Spark API is used, so the same code works on local disks, HDFS and
object stores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillroll.session import new_run_id, warehouse_root

MARKERS = "_published"
MARKER_SCHEMA = "name string, version string, published_at string, fmt string, rows long, earlier array<string>, dropped string"


class Warehouse:
    """Versioned tables (Parquet or CSV) under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        # versions this instance made current; saves re-reading their markers
        self._known: dict[str, dict] = {}

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_version(self, name: str) -> dict | None:
        if name in self._known:
            return self._known[name]
        try:
            markers = self.spark.read.schema(MARKER_SCHEMA).option("recursiveFileLookup", True).json(f"{self.root}/{MARKERS}")
        except AnalysisException:
            return None
        rows = markers.where(F.col("name") == name).orderBy(F.desc("published_at"), F.desc("version")).limit(1).collect()
        return rows[0].asDict() if rows else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def stage(self, name: str, df: DataFrame, fmt: str = "parquet", rows: int | None = None,
              tag: str | None = None, count: bool = True) -> dict:
        """Write ``df`` as a new, not yet current, version of ``name``; returns its marker.

        Row counts of Parquet versions come from file footers; CSV versions
        record ``rows`` when the caller knows it.
        """
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        version = f"v{stamp}-{new_run_id()}" + (f"-{tag}" if tag else "")
        path = f"{self._table_dir(name)}/{version}"
        writer = df.write.mode("errorifexists")
        if fmt == "csv":
            writer.option("header", True).option("escape", '"').csv(path)
        else:
            writer.format(fmt).save(path)
        if fmt != "csv" and count:
            rows = self._load([path], fmt).count()
        return {"name": name, "version": version, "fmt": fmt, "rows": rows}

    def stage_more(self, name: str, df: DataFrame, dropped: str | None = None, dropped_rows: int = 0) -> dict:
        """Write ``df`` as further rows of the current version of ``name``; returns the marker of both together.

        ``dropped`` is an SQL condition on rows that no longer count, as many
        as ``dropped_rows``. It must never be null, nor hold for any new row.
        """
        before = self.current_version(name)
        more = self.stage(name, df, before["fmt"])
        return more | {"earlier": [*(before.get("earlier") or []), before["version"]], "rows": before["rows"] + more["rows"] - dropped_rows,
                       "dropped": " OR ".join(filter(None, [before.get("dropped"), dropped])) or None}

    def read_staged(self, staged: dict, schema=None) -> DataFrame:
        versions = [*(staged.get("earlier") or []), staged["version"]]
        rows = self._load([f"{self._table_dir(staged['name'])}/{version}" for version in versions], staged["fmt"], schema)
        return rows.where(f"NOT ({staged['dropped']})") if staged.get("dropped") else rows

    def commit(self, *staged: dict) -> dict:
        """Make staged versions current, all in the same moment; returns the first one's marker."""
        now = dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")
        markers = [{"earlier": None, "dropped": None, **t, "published_at": now} for t in staged]
        self.spark.createDataFrame(markers, MARKER_SCHEMA).coalesce(1).write.json(f"{self.root}/{MARKERS}/{new_run_id()}")
        self._known.update((m["name"], m) for m in markers)
        return markers[0]

    def publish(self, name: str, df: DataFrame, fmt: str = "parquet", rows: int | None = None) -> dict:
        """Write ``df`` as a new version of ``name`` and make it current; returns the marker."""
        return self.commit(self.stage(name, df, fmt, rows))

    def _load(self, paths: list[str], fmt: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if fmt == "csv":
            return reader.option("header", True).csv(paths)
        return reader.format(fmt).load(paths)

    def read(self, name: str, schema=None) -> DataFrame:
        marker = self.current_version(name)
        if marker is None:
            raise FileNotFoundError(f"table {name!r} has no published version under {self.root}")
        return self.read_staged(marker, schema)

    def row_count(self, name: str) -> int | None:
        marker = self.current_version(name)
        if marker is None:
            return None
        return marker["rows"] if marker["rows"] is not None else self.read(name).count()
