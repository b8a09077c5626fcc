"""Check, clean and profile raw CSV lines.

``lines`` has the columns ``dataset`` and ``raw_line``, and ``descriptors`` has ``dataset`` and
``schema_text``. Descriptors are joined as data, so one pass serves any number of datasets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reshapekit.functions.columns import as_columns, evaluate_once
from reshapekit.functions.csv_fields import (
    DEFAULT_DIALECT,
    CsvDialect,
    field_value,
    parse_as,
    split_fields,
)
from reshapekit.functions.text import is_blank
from reshapekit.operators.aggregates import ordered_list
from reshapekit.schemas.descriptor import TYPES, Descriptor, described_columns

# The types that not every value fits, from the most specific to the least.
_STRICT_TYPES = ["integer", "double", "date", "bool"]


def clean_records(
    lines: DataFrame,
    descriptor: Descriptor,
    keep: Sequence[str] = (),
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """The descriptor's typed columns, followed by those in ``keep``.

    Fields are trimmed where the descriptor says so. One that is then empty, the null token or
    not of its type is NULL.
    """
    columns = []
    for number, column in enumerate(descriptor.columns):
        text = field_value(F.get("_fields", number), column.trim, dialect)
        columns.append(parse_as(text, column.type_name, dialect).alias(column.name))
    split = _with_fields(lines.filter(~is_blank("raw_line")), dialect)
    return split.select(*columns, *as_columns(keep))


def check_csv_lines(
    lines: DataFrame, descriptors: DataFrame, dialect: CsvDialect = DEFAULT_DIALECT
) -> DataFrame:
    """Add ``reason`` and ``column_name`` to every line that is not blank.

    ``reason`` is NULL for a good line, and otherwise the first of:

    - ``no_descriptor``: the dataset has none, or one with an unknown type;
    - ``field_count``: the line has too few or too many fields;
    - ``bad_value``: the field in ``column_name``, the leftmost such, is not of its type;
    - ``required``: the field in ``column_name`` is null but not nullable.
    """
    columns = F.col("_columns")
    fields = F.col("_fields")
    faults = F.col("_faults")
    usable = _layouts(descriptors).filter(
        F.forall(columns, lambda c: c["type_name"].isin(*TYPES))
    )
    joined = lines.filter(~is_blank("raw_line")).join(usable, "dataset", "left")
    found = F.zip_with(
        fields, columns, lambda field, column: _fault(field, column, dialect)
    )
    checked = evaluate_once(_with_fields(joined, dialect), "_faults", found)

    reason = (
        F.when(columns.isNull(), "no_descriptor")
        .when(F.size(fields) != F.size(columns), "field_count")
        .when(F.array_contains(faults, "bad_value"), "bad_value")
        .when(F.array_contains(faults, "required"), "required")
    )
    leftmost = (F.array_position(faults, F.col("reason")) - 1).cast("int")
    return checked.withColumn("reason", reason).select(
        *as_columns(lines.columns),
        "reason",
        F.get(columns, leftmost)["name"].alias("column_name"),
    )


def _with_fields(lines: DataFrame, dialect: CsvDialect) -> DataFrame:
    return evaluate_once(lines, "_fields", split_fields("raw_line", dialect))


def _fault(field: Column, column: Column, dialect: CsvDialect) -> Column:
    value = field_value(field, column["trim"], dialect)
    fault = F.when(value.isNull(), F.when(~column["nullable"], "required"))
    for type_name in _STRICT_TYPES:
        misfit = F.when(parse_as(value, type_name, dialect).isNull(), "bad_value")
        fault = fault.when(column["type_name"] == type_name, misfit)
    return fault


def repeated_keys(
    lines: DataFrame,
    descriptors: DataFrame,
    within: Sequence[str],
    line_id: str,
    dialect: CsvDialect = DEFAULT_DIALECT,
) -> DataFrame:
    """The primary keys that occur on several lines of one dataset and value of ``within``.

    Key fields compare as text, and lines with an incomplete key are ignored. Gives
    ``key_values``, ``n_lines``, ``n_variants`` (distinct line texts) and the least line id.
    """
    numbered = F.transform("_columns", lambda column, i: column.withField("index", i))
    key_columns = F.filter(numbered, lambda column: column["primary_key"]).alias("_key")
    keyed = (
        _layouts(descriptors).select("dataset", key_columns).filter(F.size("_key") > 0)
    )

    split = _with_fields(lines.join(keyed, "dataset"), dialect)
    values = F.transform(
        "_key",
        lambda key: field_value(F.get("_fields", key["index"]), key["trim"], dialect),
    )
    complete = evaluate_once(split, "key_values", values).filter(
        F.forall("key_values", lambda value: value.isNotNull())
    )
    counted = complete.groupBy("dataset", *as_columns(within), "key_values").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("raw_line").alias("n_variants"),
        F.min(line_id).alias(f"first_{line_id}"),
    )
    return counted.filter(F.col("n_lines") > 1)


def _layouts(descriptors: DataFrame) -> DataFrame:
    return descriptors.select(
        "dataset", described_columns(F.col("schema_text")).alias("_columns")
    )


def guess_field_types(
    lines: DataFrame, min_percent: int = 90, dialect: CsvDialect = DEFAULT_DIALECT
) -> DataFrame:
    """Per ``dataset`` and ``pos``, the most specific type that ``min_percent`` of values fit.

    Gives ``type_name``, ``n_values`` and ``n_fitting``. Fields are trimmed, and positions that
    never hold a value are left out.
    """
    value = F.col("value")
    fields = F.posexplode(split_fields("raw_line", dialect)).alias("pos", "field")
    values = evaluate_once(
        lines.select("dataset", fields),
        "value",
        field_value(F.col("field"), dialect=dialect),
    ).filter(value.isNotNull())
    # A value's ends rule out most types, so that only the one or two that can fit are tried.
    ends_in_digit = value.substr(-1, 1).between("0", "9")
    may_fit = {
        "integer": ends_in_digit & ~value.contains("."),
        # Codes such as 12E4 would pass for numbers, so an exponent is no evidence of a double.
        "double": ends_in_digit & ~value.contains("e") & ~value.contains("E"),
        "date": ends_in_digit | F.lit(not dialect.date_format.endswith(("y", "d"))),
        "bool": value.endswith("e") | value.endswith("E"),
    }
    fitting = [
        F.count(F.when(may_fit[name], parse_as(value, name, dialect))).alias(name)
        for name in _STRICT_TYPES
    ]
    counts = values.groupBy("dataset", "pos").agg(
        F.count("*").alias("string"), *fitting
    )
    total = F.col("string")
    choices = [
        F.when(
            F.col(name) * 100 >= total * min_percent,
            F.struct(F.lit(name).alias("type_name"), F.col(name).alias("n_fitting")),
        )
        for name in [*_STRICT_TYPES, "string"]
    ]
    return counts.withColumn("best", F.coalesce(*choices)).select(
        "dataset", "pos", "best.type_name", total.alias("n_values"), "best.n_fitting"
    )


def draft_descriptors(field_types: DataFrame) -> DataFrame:
    """Turn the result of :func:`guess_field_types` into ``dataset`` and ``schema_text``.

    Columns are named by position. One that never held a value is drafted as a string, so that
    those after it keep their places.
    """
    types = F.map_from_entries(ordered_list(F.struct("pos", "type_name")))
    datasets = field_types.groupBy("dataset").agg(
        types.alias("types"), F.max("pos").alias("last")
    )
    entries = F.transform(
        F.sequence(F.lit(0), "last"),
        lambda pos: F.struct(
            F.concat(F.lit("column_"), pos).alias("name"),
            F.coalesce(F.col("types")[pos], F.lit("string")).alias("_type"),
            pos.alias("position"),
            F.col("dataset").alias("table"),
            F.lit(True).alias("nullable"),
            F.lit(True).alias("trim"),
            F.lit(False).alias("primaryKey"),
        ),
    )
    return datasets.select(
        "dataset", F.to_json(entries, {"pretty": "true"}).alias("schema_text")
    )
