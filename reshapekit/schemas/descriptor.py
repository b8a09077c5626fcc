"""Column descriptors: JSON files that define the schema of a headerless CSV dataset.

A descriptor is an array with one entry per column, in CSV field order::

    [{"name": "id", "_type": "integer", "nullable": false, "trim": true, "primaryKey": true}]

Entries may contain extra keys, such as ``position``, ``table`` and ``id``. These do not affect
how a file is read and are preserved as column metadata.
"""

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from reshapekit import storage

# Supported descriptor type names (case-sensitive).
SPARK_TYPES = {
    "double": DoubleType(),
    "integer": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "bool": BooleanType(),
}

_ENTRIES_SCHEMA = "array<struct<name:string, _type:string, nullable:boolean, trim:boolean, primaryKey:boolean>>"


class DescriptorError(ValueError):
    """Raised when a descriptor cannot be converted to a schema."""


@dataclass(frozen=True)
class DescribedColumn:
    """A single column definition in a descriptor."""

    name: str
    type_name: str
    nullable: bool = True
    trim: bool = False
    primary_key: bool = False
    metadata: dict = field(default_factory=dict)

    @classmethod
    def from_entry(cls, entry: object) -> "DescribedColumn":
        """Validate and convert a parsed entry. Only ``name`` and ``_type`` are required."""
        if not isinstance(entry, dict) or not isinstance(entry.get("name"), str):
            raise DescriptorError(f"The entry {entry!r} has no column name.")
        type_name = entry.get("_type")
        if not isinstance(type_name, str) or type_name not in SPARK_TYPES:
            raise DescriptorError(
                f"Column {entry['name']!r} has the unknown type {type_name!r}; "
                f"the known types are {', '.join(SPARK_TYPES)}."
            )
        properties = {key: value for key, value in entry.items() if value is not None}
        return cls(
            name=entry["name"],
            type_name=type_name,
            nullable=properties.get("nullable", True),
            trim=properties.get("trim", False),
            primary_key=properties.get("primaryKey", False),
            metadata=properties,
        )


@dataclass(frozen=True)
class Descriptor:
    """The column definitions of a CSV dataset, in field order."""

    columns: tuple[DescribedColumn, ...]

    @classmethod
    def parse(cls, text: str) -> "Descriptor":
        """Parse a descriptor from JSON. Raises :class:`DescriptorError` if it is invalid."""
        try:
            entries = json.loads(text)
        except ValueError as error:
            raise DescriptorError(f"The descriptor is not JSON: {error}") from error
        if not isinstance(entries, list) or not entries:
            raise DescriptorError(
                "A descriptor must be a JSON array with at least one column."
            )
        columns = tuple(DescribedColumn.from_entry(entry) for entry in entries)
        seen = set()
        for column in columns:
            if column.name.lower() in seen:
                raise DescriptorError(f"Column {column.name!r} is described twice.")
            seen.add(column.name.lower())
        return cls(columns)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Descriptor":
        """Read a descriptor file from any file system supported by the session."""
        return cls.parse(storage.read_small_file(spark, path))

    @property
    def schema(self) -> StructType:
        """The declared Spark schema, including nullability."""
        return StructType(
            [
                StructField(c.name, SPARK_TYPES[c.type_name], c.nullable, c.metadata)
                for c in self.columns
            ]
        )

    @property
    def primary_key(self) -> list[str]:
        """The names of the primary key columns."""
        return [column.name for column in self.columns if column.primary_key]


def parse_descriptor_columns(descriptor_json: Column) -> Column:
    """Parse descriptor JSON into an array of structs, for jobs that join descriptors as data.

    The structs use the fields and defaults of :class:`DescribedColumn`, but accept any type name.
    """
    return F.transform(
        F.from_json(descriptor_json, _ENTRIES_SCHEMA),
        lambda entry: F.struct(
            entry["name"].alias("name"),
            entry["_type"].alias("type_name"),
            F.coalesce(entry["nullable"], F.lit(True)).alias("nullable"),
            F.coalesce(entry["trim"], F.lit(False)).alias("trim"),
            F.coalesce(entry["primaryKey"], F.lit(False)).alias("primary_key"),
        ),
    )
