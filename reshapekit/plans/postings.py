"""Jobs on ``postings``. Rows with the same ``posting_id`` are duplicates caused by redelivery."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reshapekit.functions.arrays import flatten_distinct
from reshapekit.functions.dates import parse_date
from reshapekit.functions.decimals import (
    cast_decimal,
    exact_sum,
    split_decimal,
    combine_partial_sums,
)
from reshapekit.functions.text import hash_key
from reshapekit.operators.aggregates import (
    collect_by_key,
    nest_pages,
    ordered_list,
    union_arrays_by_key,
)
from reshapekit.operators.joins import set_difference
from reshapekit.operators.keys import (
    find_key_collisions,
    find_inconsistent_keys,
    assign_surrogate_keys,
)
from reshapekit.operators.positional import limit_rows, with_row_ids, with_running_sums
from reshapekit.operators.ranges import collapse_ranges, expand_range, count_range_steps
from reshapekit.operators.sketches import find_heavy_hitters
from reshapekit.schemas.binding import bind_schema
from reshapekit.sinks.files import sink_json
from reshapekit.sinks.keyed_table import KeyedTable
from reshapekit.sinks.mirror import DatabaseConfig, DatabaseTable
from reshapekit.sinks.sqlite_table import SqliteTable
from reshapekit.sources.archive import read_table
from reshapekit.storage import working_folder
from reshapekit.streaming.backfill import backfill
from reshapekit.streaming.dedup import deduplicate_stream
from reshapekit.streaming.sources import stream_feed
from reshapekit.streaming.streams import (
    AppendingStream,
    AggregatingStream,
    Stream,
    UpsertingStream,
    UpsertTarget,
)

# Chronological sort order for postings, with the id as a tiebreaker.
POSTING_ORDER = ("posted_at", "posting_id")

# The columns hashed to form a posting's database key.
KEY_COLUMNS = ("acc", "date_text")

# The posting columns retained by the streaming jobs.
LEDGER_COLUMNS = ("posting_id", "acc", "date_text", "credit", "posted_at")

# Accepted input formats for value dates. Leading zeros are optional.
VALUE_DATE_FORMATS = ("d/M/yyyy", "d-M-yyyy")

ACCOUNT_KEY = "acc bigint, account_key bigint"
COST_RECORD = "posting_id bigint, cost decimal(38,18)"


def with_exact_cost(postings: DataFrame) -> DataFrame:
    """Add a decimal ``cost`` column: 0 for a missing amount, NULL on overflow."""
    return postings.fillna({"cost_amount": 0.0}).withColumn(
        "cost", cast_decimal("cost_amount")
    )


def union_account_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each account's distinct currencies in order of first use.

    Accounts with no currencies get an empty array.
    """
    postings = read_table(spark, data_dir, "postings")
    return union_arrays_by_key(postings, ["acc"], "ccy", POSTING_ORDER)


def collect_currency_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the currency arrays per account and day, unchanged and in posting order.

    Each group must fit in a single row. For larger groups, use :func:`page_currency_arrays`.
    """
    postings = read_table(spark, data_dir, "postings").withColumn(
        "posted_day", _posted_day()
    )
    daily_arrays = collect_by_key(postings, ["acc", "posted_day"], "ccy", POSTING_ORDER)
    return daily_arrays.withColumnRenamed("ccy", "ccy_lists")


def page_currency_arrays(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate the currency arrays per account and day to bound row size for hot accounts.

    ``ccy`` holds each page's distinct currency codes in order of first use.
    """
    postings = read_table(spark, data_dir, "postings").select(
        "acc", *POSTING_ORDER, "ccy"
    )
    currency_postings = postings.dropna(subset="ccy").withColumn(
        "posted_day", _posted_day()
    )
    pages = nest_pages(
        currency_postings,
        "entries",
        ["ccy"],
        ["acc", "posted_day"],
        POSTING_ORDER,
        page_size,
    )
    ccy_lists = F.col("entries.ccy")
    return pages.withColumns(
        {"ccy_lists": ccy_lists, "ccy": flatten_distinct(ccy_lists)}
    ).drop("entries")


def approx_hot_accounts(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find accounts with a large share of all currency codes, to detect skew before aggregating.

    The estimation error is within ``min_share / 5`` of the total code count.
    """
    codes = read_table(spark, data_dir, "postings").select("acc", F.explode("ccy"))
    heavy_hitters = find_heavy_hitters(
        codes, "acc", min_share, error_share=min_share / 5
    )
    return heavy_hitters.withColumnRenamed("approx_rows", "approx_elements")


def expand_credit_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each row into one row per integer from 0 to its credit, inclusive.

    Negative and NULL credits produce no rows. Very large ranges are split across tasks.
    """
    postings = read_table(spark, data_dir, "postings")
    return expand_range(
        postings.select("posting_id", "acc", "credit", "date_text"), "credit"
    )


def credit_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each step, count the distinct postings and accounts with at least that much credit.

    This is equivalent to grouping the expanded ranges by step, without the cost of expanding them.
    """
    postings = read_table(spark, data_dir, "postings").select(
        "posting_id", "acc", "credit"
    )
    counts = count_range_steps(postings.distinct(), "credit", owner="acc")
    return counts.withColumnsRenamed({"n_rows": "n_postings", "n_owners": "n_accounts"})


def account_active_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each account's posting dates into ranges of consecutive days.

    Gaps between an account's ranges are periods of inactivity.
    """
    postings = read_table(spark, data_dir, "postings").withColumn(
        "posted_day", _posted_day()
    )
    return collapse_ranges(postings, ["acc"], "posted_day").toDF(
        "acc", "first_day", "last_day"
    )


def costs_to_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing credits and costs with zero, and cast costs to exact decimals.

    A cost of 7.35 becomes exactly 7.35, so sums are accurate to the cent. Overflow yields NULL.
    """
    postings = with_exact_cost(
        read_table(spark, data_dir, "postings").fillna({"credit": 0})
    )
    return bind_schema(
        postings.select("posting_id", "date_text", "credit", "cost"), COST_RECORD
    )


def account_statements_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one JSON statement per account and day with its exact total, currencies and entries.

    Redelivered postings are deduplicated. Fails if ``output`` already exists. Returns the
    statements read back from the output. Use :func:`page_account_statements` for accounts whose
    daily volume is too large for a single row.
    """
    postings = _read_deduplicated_costs(spark, data_dir, "ccy").withColumn(
        "posted_day", _posted_day()
    )
    # Explode the codes to deduplicate them per statement. Only a posting's first row contributes
    # its cost and entry, to avoid double counting.
    codes = postings.select("*", F.posexplode_outer("ccy").alias("place", "code"))
    is_first = F.coalesce("place", F.lit(0)) == 0
    entry = F.when(is_first, F.struct("posting_id", "cost"))
    statements = codes.groupBy("acc", "posted_day").agg(
        exact_sum(F.when(is_first, F.col("cost"))).alias("total_cost"),
        F.sort_array(F.collect_set("code")).alias("ccy"),
        ordered_list(entry, POSTING_ORDER).alias("entries"),
    )
    return sink_json(statements, output or working_folder(spark, "statements"))


def page_account_statements(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each account's full history into statements to bound row size for hot accounts."""
    return nest_pages(
        _read_deduplicated_costs(spark, data_dir),
        into="entries",
        fields=["posting_id", "cost"],
        keys=["acc"],
        order=POSTING_ORDER,
        page_size=page_size,
        header={"first_posted": F.min("posted_at"), "page_cost": exact_sum("cost")},
    )


def account_running_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the account's exact running balance to each posting. Scales to hot accounts."""
    costs = _read_deduplicated_costs(spark, data_dir)
    high, low = split_decimal("cost")
    running_sums = with_running_sums(costs, ["acc"], POSTING_ORDER, high=high, low=low)
    balance = combine_partial_sums(F.col("high"), F.col("low")).alias("balance")
    return running_sums.select(*costs.columns, balance)


def unique_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique id to every row, including duplicates, without a shuffle.

    The ids have gaps and can differ between runs. Use :func:`dense_row_index` for stable ids.
    """
    with_ids = with_row_ids(read_table(spark, data_dir, "postings"), "row_id")
    return with_ids.select("row_id", "posting_id", "acc", "date_text")


def dense_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a consecutive, zero-based index to all rows in posting order.

    The index is deterministic and does not require a single-partition sort.
    """
    postings = read_table(spark, data_dir, "postings").select(
        "posting_id", "acc", "posted_at"
    )
    return with_row_ids(postings, "row_index", POSTING_ORDER).select(
        "row_index", *postings.columns
    )


def preview_top_rows(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return a deterministic preview of the top rows by credit."""
    postings = read_table(spark, data_dir, "postings")
    projected = postings.select("posting_id", "acc", "credit", "date_text")
    return limit_rows(projected, rows, [F.desc_nulls_last("credit"), "posting_id"])


def set_difference_by_period(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-04-01 00:00:00"
) -> DataFrame:
    """Find the (account, place) pairs that occur before ``cutoff`` but not at or after it.

    These are the places an account no longer posts to. The result is sorted.
    """
    postings = read_table(spark, data_dir, "postings")
    before_cutoff = F.col("posted_at") < F.lit(cutoff).cast("timestamp_ntz")
    return set_difference(
        postings.filter(before_cutoff),
        postings.filter(~before_cutoff),
        ["acc", "place_id"],
    )


def hash_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct (account, date) pairs whose concatenation yields the same database key.

    An upsert keeps only one of them. ``safe_id`` is the key computed with a separator.
    """
    return find_key_collisions(
        read_table(spark, data_dir, "postings"), KEY_COLUMNS
    ).toDF(*KEY_COLUMNS, "db_id", "n_pairs", "safe_id")


def hash_key_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (account, date) pairs with multiple database keys due to inconsistent date formats.

    An upsert treats them as different records. This is the opposite of :func:`hash_key_collisions`.
    """
    normalized_columns = {
        "date_text": parse_date(F.trim("date_text"), *VALUE_DATE_FORMATS)
    }
    inconsistent_keys = find_inconsistent_keys(
        read_table(spark, data_dir, "postings"), KEY_COLUMNS, normalized_columns
    )
    return inconsistent_keys.withColumnsRenamed(
        {"date_text_meaning": "value_date", "key": "db_id"}
    )


def assign_account_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of sequential surrogate keys for accounts, in order of first posting.

    A rerun with the same ``output`` assigns keys only to new accounts; existing keys never change.
    """
    output_dir = output or working_folder(spark, "account-keys")
    table = KeyedTable(
        spark, output_dir, StructType.fromDDL(ACCOUNT_KEY), ["acc"], ["account_key"]
    )
    postings = read_table(spark, data_dir, "postings")
    table.upsert(
        assign_surrogate_keys(
            postings, table.read(), ["acc"], POSTING_ORDER, "account_key"
        )
    )
    return table.read()


def hash_keys_to_database(
    spark: SparkSession,
    data_dir: str,
    database: str | DatabaseConfig | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Upsert each (account, date) pair into a database by surrogate key and read the table back.

    The key is a hash, so tasks need no shared counter, and retries and reruns are idempotent. Rows
    with a NULL account or date have no key and are dropped.

    ``database`` is either a ``DatabaseConfig`` or a directory, mounted on every executor, that
    holds ``shards`` SQLite files. It is required unless the working folders are mounted.
    """
    keyed = _with_db_id(
        read_table(spark, data_dir, "postings").select(*KEY_COLUMNS, *POSTING_ORDER)
    )
    table = _build_upsert_target(
        keyed, database or working_folder(spark, "database"), shards
    )
    table.upsert(keyed)
    return table.read().select("db_id", *KEY_COLUMNS)


def stream_hash_key_upsert(
    spark: SparkSession,
    data_dir: str,
    database: str | DatabaseConfig | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Backfill the database with the latest posting per surrogate key by streaming the archive."""
    postings = read_table(spark, data_dir, "postings").select(*LEDGER_COLUMNS)
    build_stream = partial(follow_database_keys, database=database, shards=shards)
    return backfill(build_stream, postings, "posted_at")


def follow_database_keys(
    spark: SparkSession,
    landing: str,
    output: str,
    database: str | DatabaseConfig | None = None,
    shards: int | None = None,
) -> Stream:
    """Build a stream that upserts the latest posting per surrogate key into a database.

    The checkpoint is stored in ``output``, which is also the default ``database`` location.
    """
    keyed = _with_db_id(stream_feed(spark, landing, "postings").select(*LEDGER_COLUMNS))
    table = _build_upsert_target(keyed, database or output, shards)
    # Drop db_id to avoid hashing every row in the batch; the table hashes only the rows it writes.
    return UpsertingStream(keyed.drop("db_id"), output, table)


def stream_dedup_postings(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Backfill the deduplicated postings table by streaming the archive."""
    postings = read_table(spark, data_dir, "postings").select(*LEDGER_COLUMNS)
    return backfill(
        follow_new_postings, postings, "posted_at", state_partitions=state_partitions
    )


def follow_new_postings(
    spark: SparkSession, landing: str, output: str, thin: bool = False
) -> Stream:
    """Build a stream that appends postings, dropping duplicates no matter how late they arrive.

    Set ``thin`` when duplicates of one posting can make up a large share of an input batch.
    """
    postings = stream_feed(spark, landing, "postings").select(*LEDGER_COLUMNS)
    return AppendingStream(deduplicate_stream(postings, ["posting_id"], thin), output)


def stream_currency_union(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Backfill each account's set of currencies by streaming the archive."""
    postings = read_table(spark, data_dir, "postings").select("acc", "ccy", "posted_at")
    return backfill(
        follow_currencies, postings, "posted_at", state_partitions=state_partitions
    )


def follow_currencies(spark: SparkSession, landing: str, output: str) -> Stream:
    """Build a stream that tracks each account's sorted currency set and latest posting time.

    State holds only the distinct codes per account, regardless of its number of postings.
    """
    codes = stream_feed(spark, landing, "postings").withColumn(
        "code", F.explode_outer("ccy")
    )
    accounts = codes.groupBy("acc").agg(
        F.sort_array(F.collect_set("code")).alias("ccy"),
        F.max("posted_at").alias("last_posted"),
    )
    return AggregatingStream(accounts, output, keys=["acc"])


def _read_deduplicated_costs(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read deduplicated postings with account, sort keys, extra ``columns`` and exact ``cost``."""
    postings = read_table(spark, data_dir, "postings")
    deduplicated = postings.select(
        "acc", *POSTING_ORDER, *columns, "cost_amount"
    ).distinct()
    return with_exact_cost(deduplicated).drop("cost_amount")


def _with_db_id(postings: DataFrame) -> DataFrame:
    return postings.dropna(subset=KEY_COLUMNS).select(
        hash_key(*KEY_COLUMNS).alias("db_id"), "*"
    )


def _build_upsert_target(
    keyed: DataFrame, database: str | DatabaseConfig, shards: int | None
) -> UpsertTarget:
    table_args = (keyed.sparkSession, database, keyed.schema, ["db_id"], POSTING_ORDER)
    if isinstance(database, DatabaseConfig):
        return DatabaseTable(*table_args, key_parts=KEY_COLUMNS)
    return SqliteTable(*table_args, shards, key_parts=KEY_COLUMNS)


def _posted_day() -> Column:
    return F.col("posted_at").cast("date")
