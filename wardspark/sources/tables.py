"""Declared schemas of the clinic tables and the readers that apply them.

Tables are read with an explicit schema rather than inferred, so a drifted
file fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardspark.presets import ASSAYS

_D = T.DoubleType()
_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ENCOUNTERS = _schema(
    ("encounter_id", _L), ("ts", _TS), ("recorded_at", _TS), ("site", _S),
    ("patient_id", _S), ("age", _I), ("esi", _S), ("arrival", _S),
    ("symptoms", _S), ("wait_min", _D), ("condition", _S), ("admit", _B),
    ("los_h", _D), *[(a, _D) for a in ASSAYS], ("note", _S),
)

PATIENTS = _schema(
    ("patient_id", _S), ("age", _I), ("sex", _S), ("home_site", _S), ("payer", _S),
    ("htn", _B), ("dm", _B), ("copd", _B), ("cad", _B), ("registered_at", _TS),
)

TICKETS = _schema(("ticket_id", _L), ("received_at", _TS), ("channel", _S), ("body", _S))

STOCK_COUNTS = _schema(("site", _S), ("assay", _S), ("counted_at", _TS), ("on_hand", _D))

SITES = _schema(("site", _S), ("base_wait_min", _D), ("beds", _I), ("opened_on", T.DateType()))

CONDITIONS = _schema(
    ("condition", _S), ("ord", _I), ("popularity", _D), ("admit_base", _D),
    ("typical_los_h", _D), ("respiratory", _B), ("symptoms", T.ArrayType(_S, True)),
)

ASSAYS_SCHEMA = _schema(
    ("assay", _S), ("ord", _I), ("unit_cost", _D), ("ref_low", _D), ("ref_high", _D),
    ("decimals", _I),
)

PROTOCOL_WEIGHTS = _schema(("condition", _S), ("assay", _S), ("pos", _I), ("weight", _D))

LAB_PROTOTYPES = _schema(("condition", _S), ("assay", _S), ("typical_value", _D))

DAY_SEASONS = _schema(("day", T.DateType()), ("season", _S))

SCHEMAS: dict[str, T.StructType] = {
    "encounters": ENCOUNTERS,
    "patients": PATIENTS,
    "tickets": TICKETS,
    "stock_counts": STOCK_COUNTS,
    "sites": SITES,
    "conditions": CONDITIONS,
    "assays": ASSAYS_SCHEMA,
    "protocol_weights": PROTOCOL_WEIGHTS,
    "lab_prototypes": LAB_PROTOTYPES,
    "day_seasons": DAY_SEASONS,
}

# Tables whose size is fixed by the domain (sites, conditions, assays, days);
# only these are ever broadcast.
FIXED_SIZE = frozenset(
    {"sites", "conditions", "assays", "protocol_weights", "lab_prototypes", "day_seasons"}
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a folder or a single file)."""
    single = os.path.join(root, f"{name}.parquet")
    return single


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one clinic table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the clinic tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def stream_path(root: str, name: str) -> str:
    """Path a file stream watches for table ``name``.

    A folder is watched as it is (new files are new micro-batches); a single
    file is addressed by a one-name glob, since Spark's file stream source
    reads folders and globs.
    """
    path = table_path(root, name)
    if os.path.isdir(path):
        return path
    return os.path.join(root, "{" + os.path.basename(path) + "}")


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` as a stream of its files, in file order."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(root, name))
