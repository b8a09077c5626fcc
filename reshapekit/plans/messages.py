"""Jobs on ``text_files``, a directory tree of message files with one row per file."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshapekit.operators import file_records
from reshapekit.operators.text_classifier import TextClassifier, accuracy
from reshapekit.schemas.binding import bind_schema
from reshapekit.sinks.files import sink_parquet, sink_whole_files
from reshapekit.sources.archive import read_table
from reshapekit.sources.restore import restore_files
from reshapekit.sources.whole_files import scan_whole_text
from reshapekit.storage import working_folder, write_small_file
from reshapekit.streaming.backfill import backfill
from reshapekit.streaming.sources import stream_feed, stream_text_dirs
from reshapekit.streaming.streams import AppendingStream, AggregatingStream, Stream

logger = logging.getLogger(__name__)

FILE_RECORD = "id string, input string"

# A labelled file goes to the test split if its path hash starts with one of these hex digits.
TEST_DIGITS = ("0", "1", "2", "3")

# Maps the table's column names to the names the file operators expect.
_FILE_COLUMNS = {"file_path": "path", "file_text": "content"}


def load_directory_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the directory tree and parse each file into one record with its ID and message.

    Files are read whole because a message can span lines. Empty files also produce a record.
    """
    files = scan_whole_text(spark, restore_files(_files(spark, data_dir)), folders="*")
    return bind_schema(file_records.extract_file_records(files), FILE_RECORD)


def stream_text_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the table of all lines by restoring the files into watched folders."""
    return backfill(
        follow_text, _files(spark, data_dir), "modified_at", deliver=sink_whole_files
    )


def follow_text(
    spark: SparkSession, landing: str, output: str, folders: Sequence[str] = ("*",)
) -> Stream:
    """Append every line of the files in the landing folders to a table, exactly once."""
    lines = stream_text_dirs(spark, [f"{landing}/{folder}" for folder in folders])
    return AppendingStream(lines, output)


def stream_file_records(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Backfill the file count and latest message per ID by streaming the archived files."""
    files = read_table(spark, data_dir, "text_files")
    return backfill(
        follow_file_records, files, "modified_at", state_partitions=state_partitions
    )


def follow_file_records(spark: SparkSession, landing: str, output: str) -> Stream:
    """Maintain the file count and latest message per ID."""
    files = stream_feed(spark, landing, "text_files").withColumnsRenamed(_FILE_COLUMNS)
    return AggregatingStream(
        file_records.latest_file_records(files), output, keys=["id"]
    )


def stream_line_counts(
    spark: SparkSession, data_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Backfill the windowed file and line counts by streaming the archived files."""
    files = read_table(spark, data_dir, "text_files")
    return backfill(
        follow_line_counts, files, "modified_at", state_partitions=state_partitions
    )


def follow_line_counts(spark: SparkSession, landing: str, output: str) -> Stream:
    """Maintain file and line counts per folder in five-second tumbling windows."""
    files = stream_feed(spark, landing, "text_files").withColumnsRenamed(_FILE_COLUMNS)
    window_counts = file_records.folder_activity(files)
    return AggregatingStream(window_counts, output, keys=["folder", "window_start"])


def classify_file_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on the labelled messages and predict a topic for every file.

    About a quarter of the labelled files are held out as a test set. Test accuracy is logged and
    written to ``accuracy.json`` alongside ``predictions``.
    """
    is_test = F.substring(F.sha2("file_path", 256), 1, 1).isin(*TEST_DIGITS)
    split = (
        F.when(F.col("topic").isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    files = read_table(spark, data_dir, "text_files").withColumns(
        {"split": split, "message": file_records.message("file_text")}
    )
    classifier = TextClassifier.train(
        files.filter(F.col("split") == "train"), "message", "topic"
    )
    predictions = classifier.predict(files, "message", into="predicted_topic")

    output = output or working_folder(spark, "topics")
    written_df = sink_parquet(
        predictions.select("file_path", "split", "predicted_topic", "topic"),
        f"{output}/predictions",
    )
    score = accuracy(
        written_df.filter(F.col("split") == "test"), "topic", "predicted_topic"
    )
    write_small_file(spark, f"{output}/accuracy.json", json.dumps(score._asdict()))
    if score.rows:
        logger.info("Accuracy on %d test files: %.3f", score.rows, score.accuracy)
    return written_df.drop("topic")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files").withColumnsRenamed(_FILE_COLUMNS)
