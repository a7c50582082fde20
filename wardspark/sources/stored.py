"""Tables that are updated in place, part by part, with a commit record.

Data files are written into a new folder first.  A small commit record then says
where each changed part lies from now on; only that last step changes what readers
see.  A run that stops before it leaves the old state, and no file is overwritten or removed.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT = "version long, part string, folder string, columns string"
# Names the folder of each part's files.
_FOLDER = "_folder"


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether both hold the same rows, as often: compares row counts and two sums of row hashes."""
    def digest(df: DataFrame):
        halves = [F.sum(F.xxhash64(F.lit(k), *df.columns).cast("decimal(20, 0)")) for k in (1, 2)]
        return df.agg(F.count(F.lit(1)), *halves).first()

    return digest(a) == digest(b)


class StoredTable:
    """A table under ``path`` whose column ``part`` (of few values) says which rows are replaced together.

    One writer at a time; readers are free to read meanwhile.
    """

    def __init__(self, path: str, part: str):
        self.path, self.part = path, part

    def _commits(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema(_COMMIT).json(os.path.join(self.path, "commits", "*"))
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def version(self, spark: SparkSession) -> int:
        """Number of commits so far."""
        commits = self._commits(spark)
        return 0 if commits is None else commits.agg(F.max("version")).first()[0] or 0

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The committed rows; None if nothing was ever committed."""
        commits = self._commits(spark)
        if commits is None:
            return None
        # A row for each part; one without a part says that all earlier ones are gone.
        latest = commits.groupBy("part").agg(F.max(F.struct("version", "folder", "columns")).alias("at")).select("part", "at.*").collect()
        fresh = max((r.version for r in latest if r.part is None), default=0)
        now = [r for r in latest if r.version >= fresh]
        schema = T.StructType.fromJson(json.loads(max(now, key=lambda r: r.version).columns))
        folders: dict[str, list[str]] = {}
        for r in now:
            if r.part is not None:
                folders.setdefault(r.folder, []).append(r.part)
        out = spark.createDataFrame([], schema) if not folders else None
        for folder, parts in sorted(folders.items()):
            rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(_FOLDER, T.StringType())])) \
                .parquet(os.path.join(self.path, folder)).where(F.col(_FOLDER).isin(parts)).drop(_FOLDER)
            out = rows if out is None else out.unionByName(rows)
        return out

    def commit(self, spark: SparkSession, rows: DataFrame, parts: Sequence | None = None, replace: bool = False) -> None:
        """Make ``rows`` the content of ``parts`` (default: of every part that they hold; ``replace``: of the whole table)."""
        version = self.version(spark) + 1
        name = f"{version:06d}-{uuid.uuid4().hex[:8]}"
        folder = os.path.join("data", name)
        # Rows of a part end up in few files; a part that holds an outsized share is split over several writers.
        rows.withColumn(_FOLDER, F.col(self.part).cast("string")).hint("rebalance", _FOLDER).write.partitionBy(_FOLDER) \
            .parquet(os.path.join(self.path, folder))
        if parts is None:
            written = spark.read.schema(f"{_FOLDER} string").parquet(os.path.join(self.path, folder))
            parts = [r[0] for r in written.distinct().collect()]
        columns = rows.schema.json()
        entries = [(version, str(p), folder, columns) for p in parts]
        if replace or not entries:
            entries.append((version, None, folder, columns))
        spark.createDataFrame(entries, _COMMIT).coalesce(1).write.json(os.path.join(self.path, "commits", name))
