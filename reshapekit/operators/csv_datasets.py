"""Load multiple CSV datasets into one typed table per dataset."""

import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote, unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshapekit import storage
from reshapekit.functions.csv_fields import DEFAULT_DIALECT, CsvDialect
from reshapekit.operators.spread import count_non_nulls
from reshapekit.schemas.descriptor import Descriptor, DescriptorError
from reshapekit.sinks.versioned_table import VersionedTable
from reshapekit.sources.csv_files import parse_typed_rows
from reshapekit.sources.small_tables import create_inline_table

logger = logging.getLogger(__name__)

# Loading small datasets sequentially would leave most of the cluster idle.
_CONCURRENT_LOADS = 8

# Spark's placeholder for an empty value in a partition folder name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_NULL_COUNTS_SCHEMA = (
    "dataset string, column_name string, type_name string, n_rows bigint, n_null bigint"
)


@dataclass(frozen=True)
class LoadReport:
    """The tables written by a load and the reasons for skipped datasets, keyed by dataset name."""

    tables: dict[str, DataFrame]
    skipped: dict[str, str]


def load_datasets(
    spark: SparkSession,
    landing_path: str,
    descriptors: Mapping[str, str],
    output_path: str,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> LoadReport:
    """Load each ``dataset=<name>`` folder under ``landing_path`` into its :func:`dataset_table`.

    ``descriptors`` maps dataset names to descriptor text. Datasets with a missing or invalid
    descriptor are recorded in the :func:`skipped_table`. A rerun overwrites all tables.
    """
    folders = list_dataset_folders(spark, landing_path)
    valid_descriptors, skipped = resolve_descriptors(
        spark, folders, descriptors, output_path
    )

    def read_dataset(dataset: str) -> DataFrame:
        return parse_typed_rows(
            spark.read.text(folders[dataset]),
            "value",
            valid_descriptors[dataset],
            dialect,
        )

    return LoadReport(
        replace_tables(spark, output_path, valid_descriptors, read_dataset), skipped
    )


def resolve_descriptors(
    spark: SparkSession,
    datasets: Iterable[str],
    descriptors: Mapping[str, str],
    output_path: str,
) -> tuple[dict[str, Descriptor], dict[str, str]]:
    """Return parsed descriptors and skip reasons, writing the reasons to :func:`skipped_table`."""
    valid_descriptors, skipped = {}, {}
    for dataset in datasets:
        try:
            if dataset not in descriptors:
                raise DescriptorError("It has no descriptor.")
            valid_descriptors[dataset] = Descriptor.parse(descriptors[dataset])
        except DescriptorError as error:
            logger.warning("Skipping dataset %r. %s", dataset, error)
            skipped[dataset] = str(error)
    skipped_df = create_inline_table(
        spark, list(skipped.items()), "dataset string, reason string"
    )
    skipped_table(spark, output_path).replace(skipped_df)
    return valid_descriptors, skipped


def replace_tables(
    spark: SparkSession,
    output_path: str,
    datasets: Iterable[str],
    read_dataset: Callable[[str], DataFrame],
) -> dict[str, DataFrame]:
    """Overwrite each dataset's table, and clear all others under ``output_path`` as stale."""

    def load_dataset(dataset: str) -> DataFrame:
        return dataset_table(spark, output_path, dataset).replace(read_dataset(dataset))

    with ThreadPoolExecutor(_CONCURRENT_LOADS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(load_dataset), name)
            for name in datasets
        }
    tables = {name: future.result() for name, future in futures.items()}
    for dataset in list_dataset_folders(spark, output_path).keys() - tables.keys():
        dataset_table(spark, output_path, dataset).clear()
    return tables


def list_dataset_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Return the ``dataset=<name>`` folders under ``root``, keyed by dataset name."""
    return {
        _parse_dataset_name(f): f
        for f in storage.glob_folders(spark, f"{root}/dataset=*")
    }


def skipped_table(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the table of inputs skipped by the last load, each with a ``reason``."""
    return VersionedTable(spark, f"{output_path}/skipped")


def dataset_table(
    spark: SparkSession, output_path: str, dataset: str
) -> VersionedTable:
    """Return a dataset's table, URL-encoding the name to keep it directly under ``output_path``."""
    return VersionedTable(
        spark,
        f"{output_path}/dataset={quote(dataset, safe='') or _HIVE_DEFAULT_PARTITION}",
    )


def _parse_dataset_name(folder: str) -> str:
    name = folder.rpartition("/dataset=")[2]
    return "" if name == _HIVE_DEFAULT_PARTITION else unquote(name)


def count_nulls(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``type_name``, ``n_rows`` and ``n_null`` for each column of each non-empty table."""
    null_counts = [
        _count_table_nulls(dataset, table) for dataset, table in tables.items()
    ]
    return reduce(
        DataFrame.union,
        null_counts,
        create_inline_table(spark, [], _NULL_COUNTS_SCHEMA),
    )


def _count_table_nulls(dataset: str, table: DataFrame) -> DataFrame:
    type_names = F.lit([field.metadata["_type"] for field in table.schema])
    counts = count_non_nulls(table).filter(F.col("n_rows") > 0)
    return counts.select(
        F.lit(dataset),
        "column_name",
        F.map_from_arrays(F.lit(table.columns), type_names)[F.col("column_name")],
        "n_rows",
        F.col("n_rows") - F.col("n_filled"),
    )
