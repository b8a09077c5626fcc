"""Jobs on ``person_lines``: JSON person records, each with a free-text price field."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reshapekit.functions.columns import evaluate_once
from reshapekit.functions.json_values import string_value
from reshapekit.functions.money import USD_PATTERN, usd_double, usd_matches
from reshapekit.functions.text import hash_key, nth_regex_match
from reshapekit.operators import json_flatten
from reshapekit.operators.json_checks import check_json_lines
from reshapekit.operators.json_parsing import (
    infer_object_schema,
    parse_records,
    extract_json_fields,
    with_parsed_object,
)
from reshapekit.operators.json_tree import (
    infer_json_field_types,
    find_json_type_conflicts,
)
from reshapekit.operators.prices import aggregate_amounts, explode_amounts
from reshapekit.operators.relational import flatten_structs, split_into_tables
from reshapekit.operators.sketches import approx_quantiles
from reshapekit.operators.spread import count_non_nulls
from reshapekit.schemas.binding import bind_schema
from reshapekit.sinks.files import sink_parquet
from reshapekit.sinks.keyed_table import KeyedTable
from reshapekit.sinks.quarantine import sink_with_quarantine
from reshapekit.sources.archive import read_table
from reshapekit.sources.json_files import scan_json_inferred
from reshapekit.sources.restore import restore_lines
from reshapekit.storage import materialize, working_folder
from reshapekit.streaming.backfill import split_into_time_batches

ADDRESS = (
    StructType()
    .add("street", "string")
    .add("number", "string")
    .add("postcode", "string")
)
PERSON = (
    StructType().add("name", "string").add("phone", "string").add("address", ADDRESS)
)
PRICED_PERSON = StructType(
    [
        PERSON["name"],
        PERSON["phone"],
        StructField("price", StringType()),
        PERSON["address"],
    ]
)

# Ordering columns that determine the latest record for each person.
ARRIVAL_ORDER = ("received_at", "line_id")


def read_priced_people(
    spark: SparkSession, path: str, index: int = 2, extra: bool = True
) -> DataFrame:
    """Read people from JSON Lines files and extract the USD amount at ``index`` from each price.

    The inferred schema must be compatible with :data:`PERSON`. ``extra`` keeps additional fields.
    """
    people = bind_schema(scan_json_inferred(spark, path, PRICED_PERSON, extra), PERSON)
    if "price" not in people.columns:
        people = people.withColumn("price", F.lit(None).cast("string"))
    return people.withColumn(
        "price_in_dollars", nth_regex_match("price", USD_PATTERN, index)
    )


def extract_third_usd_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the feed, load it with schema inference and extract each price's third USD amount.

    ``price_in_dollars`` is an empty string if there are fewer amounts, and NULL without a price.
    """
    people = read_priced_people(
        spark, restore_lines(_lines(spark, data_dir)), extra=False
    )
    address_columns = [f"address.{name}" for name in ADDRESS.names]
    return people.select("name", "phone", *address_columns, "price", "price_in_dollars")


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the feed with its inferred type and the number of lines that contain it.

    The schema is returned as a table so it can be stored and compared across runs.
    """
    return infer_json_field_types(_lines(spark, data_dir), "raw_line")


def person_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values by type for fields with conflicting types across records.

    Schema inference has to widen these fields or read them as strings.
    """
    return find_json_type_conflicts(_lines(spark, data_dir), "raw_line")


def flatten_json_one_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document into string fields, promoting nested fields by one level.

    Returns one row per line and field. See :func:`flatten_key_collisions` for overwritten values.
    """
    flat_df = json_flatten.flatten_json(_lines(spark, data_dir), "raw_line")
    return flat_df.select("line_id", F.explode("fields").alias("field", "field_value"))


def flatten_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values overwritten by key collisions when flattening one level.

    Promoted fields are not prefixed, so an employer's ``name`` can overwrite the person's.
    """
    return json_flatten.find_flatten_collisions(
        _lines(spark, data_dir), "raw_line", keep=["line_id"]
    )


def flattened_record_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents for each distinct set of flattened field names.

    ``first_line_id`` identifies an example of each set.
    """
    key_sets = json_flatten.count_flattened_key_sets(
        _lines(spark, data_dir), "raw_line", "line_id"
    )
    return key_sets.select("first_line_id", "fields", "n_rows")


def split_person_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feed as a flat table plus a child table per array, and return non-null counts.

    The schema is inferred and ``line_id`` is the join key. The result omits all-null columns.
    """
    lines = _lines(spark, data_dir).select("line_id", "raw_line")
    people = with_parsed_object(
        lines, "raw_line", "person", infer_object_schema(lines, "raw_line")
    )
    people = materialize(flatten_structs(people.drop("raw_line")), "people")
    output = output or working_folder(spark, "person-tables")
    table_counts = [
        count_non_nulls(sink_parquet(table, f"{output}/{name}")).select(
            F.lit(name), "*"
        )
        for name, table in split_into_tables(people, "people", ["line_id"]).items()
    ]
    counts = reduce(DataFrame.union, table_counts).filter(F.col("n_filled") > 0)
    return counts.toDF("table_name", "column_name", "n_rows", "n_filled")


def quarantine_person_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine lines that are invalid or missing a price, and write the rest as typed records.

    Run this before extracting prices. Returns the quarantined lines' IDs, reasons and fields.
    """
    lines = check_json_lines(
        _lines(spark, data_dir), "raw_line", PRICED_PERSON, ["price"]
    )
    # Valid lines are stored as typed columns, so keep the raw text only for quarantined lines.
    lines = lines.withColumn(
        "raw_line", F.when(F.col("reason").isNotNull(), F.col("raw_line"))
    )
    quarantined_df = sink_with_quarantine(
        lines, output or working_folder(spark, "checked-people")
    )
    return quarantined_df.select("line_id", "reason", "field")


def merge_people_by_hash_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into a flat table of people, keyed by a hash of name and phone.

    The feed has no person ID. The latest record per person replaces the whole row, so
    late-arriving and replayed lines are safe to apply.
    """
    line_batches = split_into_time_batches(_lines(spark, data_dir), "received_at")
    parsed_batches = [_parse_keyed_people(lines) for lines in line_batches]
    table_dir = output or working_folder(spark, "current-people")
    table = KeyedTable(
        spark, table_dir, parsed_batches[0].schema, ["person_key"], ARRIVAL_ORDER
    )
    for batch in parsed_batches:
        table.upsert(batch)
    return table.read()


def all_usd_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every USD amount from the price strings, with its position and exact value.

    Non-numeric matches, such as ``USD 12/50``, are kept with a NULL amount.
    """
    return explode_amounts(_read_prices(spark, data_dir), "price")


def usd_totals_by_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count and sum of USD amounts per postcode.

    People without a postcode form one group. Lines are counted even if they contain no amount.
    """
    schema = StructType.fromDDL("price variant, address struct<postcode:string>")
    people = with_parsed_object(_lines(spark, data_dir), "raw_line", "person", schema)
    price = string_value(F.col("person.price")).alias("price")
    return aggregate_amounts(
        people.select("person.address.postcode", price), "price", ["postcode"]
    )


def approx_usd_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles of the USD amounts without sorting them.

    Returns one observed amount for each of ``percents``, along with the exact count of amounts.
    """
    matches = _read_prices(spark, data_dir).select(
        F.explode(usd_matches("price")).alias("match")
    )
    amounts = matches.select(usd_double("match").alias("amount"))
    return approx_quantiles(amounts, "amount", percents).toDF(
        "pct", "n_amounts", "amount"
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_lines")


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``line_id`` and ``price``, which is NULL unless the JSON value is a string."""
    people = extract_json_fields(
        _lines(spark, data_dir), "raw_line", {"price": ["price"]}
    )
    return people.select("line_id", string_value(F.col("price")).alias("price"))


def _parse_keyed_people(lines: DataFrame) -> DataFrame:
    people = parse_records(lines, "raw_line", PERSON, keep=ARRIVAL_ORDER)
    keyed_df = evaluate_once(
        people, "person_key", hash_key("name", "phone", separator="|")
    )
    flat_df = keyed_df.select(
        "person_key", "name", "phone", "address.*", *ARRIVAL_ORDER
    )
    return flat_df.dropna(subset="person_key")
