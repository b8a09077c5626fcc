"""Parse schemas from DDL strings such as ``id int, cost decimal(18,14)``."""

import re
from collections.abc import Mapping
from functools import cache

from pyspark.sql.types import DataType, StructField, StructType

from reshapekit.functions.headers import DDL_ENTRY


def parse_ddl_schemas(ddl_by_dataset: Mapping[str, str]) -> dict[str, StructType]:
    """Parse each dataset's DDL, keeping column names verbatim and ignoring later duplicates."""
    parse_type = cache(DataType.fromDDL)
    schemas = {}
    for dataset, ddl in ddl_by_dataset.items():
        field_types = {}
        for entry in re.findall(DDL_ENTRY, ddl):
            name, _, type_name = entry.strip(" ").partition(" ")
            if name:
                field_types.setdefault(name, parse_type(type_name.strip()))
        schemas[dataset] = StructType(
            [StructField(*entry) for entry in field_types.items()]
        )
    return schemas
