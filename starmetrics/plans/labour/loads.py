"""Loading the clean labour fact: full, per delivery, and from landing files.

The raw movements arrive as monthly deliveries (``declared_period``). The
incremental target is split by delivery: loading a delivery replaces all rows
it loaded before, also when the new ones are none. Deliveries can be loaded in
any order, reloaded, or loaded again after a stopped run, and the table always
reads as each delivered row once. Nothing is deleted: superseded loads stay on
disk until the storage owner removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.plans.labour.prepare import CLEAN_COLUMNS, clean_movements, derived_columns
from starmetrics.sources.files import parse_legacy_files, read_legacy_csv_columns
from starmetrics.sources.loads import read_current, replace_groups
from starmetrics.sources.schemas import MOVEMENTS
from starmetrics.sources.sinks import write_table
from starmetrics.sources.tables import read_table
from starmetrics.sources.workspace import shared_dir

DELIVERY = "declared_period"

# Header names of the monthly landing file for the columns kept (the file has
# 30 columns); the other raw columns are not used.
LANDING_HEADERS = {
    "competência": "period",
    "região": "region",
    "uf": "state",
    "município": "city",
    "seção": "sector",
    "subclasse": "subclass",
    "salário fixo": "salary",
    "grau de instrução": "education",
    "movimentação": "movement_type",
}


def read_movements_landing(
    spark: SparkSession, path: str, delivery: str, headers: dict[str, str] = LANDING_HEADERS
) -> DataFrame:
    """Raw movements from ``;``-separated Windows-1252 monthly landing files.

    The needed columns are picked by header name and typed as the raw
    movements table; ``delivery`` is the month (``yyyyMM``) the files were
    delivered for, stored as ``declared_period``.
    """
    raw = read_legacy_csv_columns(spark, path, headers, sep=";")
    cols = []
    for f in MOVEMENTS.fields:
        if f.name in raw.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        elif f.name == DELIVERY:
            cols.append(F.lit(delivery).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_clean_movements(clean: DataFrame, path: str) -> DataFrame:
    """Store the clean fact partitioned by year and month; return it read back."""
    return write_table(clean, path, ["year", "month"], derived_columns()).select(*CLEAN_COLUMNS)


def load_movement_files(files: DataFrame, path: str) -> DataFrame:
    """Clean the movements of landing files (``file_name``, ``content``) and store them by year and month.

    A movement type that is not a whole number counts as missing, so its
    record is dropped. Repeated records stay. Files are dealt out before they
    are split, as a table may hold many of them in one row group.
    """
    raw = parse_legacy_files(files.select("file_name", "content").repartition("file_name"), LANDING_HEADERS)
    kind = F.col("movement_type")
    raw = raw.withColumn("movement_type", F.when(kind.rlike(r"^[+-]?[0-9]+\z"), kind.try_cast("long")))
    clean = clean_movements(raw, keep=("file_name",))
    return write_table(clean, path, partition_by=["year", "month"])


def load_deliveries(raw: DataFrame, target: str, deliveries: Sequence[str] | None = None) -> None:
    """Clean and load the given deliveries (all in ``raw`` when None).

    Each loaded delivery replaces its earlier loads as a whole, even if
    cleaning leaves none of its rows; other deliveries are left as they are.
    """
    if deliveries is None:
        deliveries = [r[0] for r in raw.select(DELIVERY).distinct().collect()]
    else:
        raw = raw.filter(F.col(DELIVERY).isin(*deliveries))
    replace_groups(clean_movements(raw, keep=(DELIVERY,)), target, DELIVERY, deliveries, derived_columns())


def read_loaded_deliveries(spark: SparkSession, target: str) -> DataFrame:
    """The latest load of every delivery, with the delivery month as a string column."""
    like = clean_movements(spark.createDataFrame([], MOVEMENTS), keep=(DELIVERY,))
    return read_current(spark, target, like, DELIVERY)


# Jobs over a data folder --------------------------------------------------


def clean_movements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw movements and store them partitioned by year and month."""
    clean = clean_movements(read_table(spark, data_dir, "movements"))
    return write_clean_movements(clean, shared_dir(spark, "clean_movements"))


def movement_files_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files held in ``movement_files`` into a new clean fact."""
    return load_movement_files(read_table(spark, data_dir, "movement_files"), shared_dir(spark, "movement_files"))


def movements_incremental_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery of the raw movements into a fresh incremental target."""
    target = shared_dir(spark, "movements_by_delivery")
    load_deliveries(read_table(spark, data_dir, "movements"), target)
    return read_loaded_deliveries(spark, target)
