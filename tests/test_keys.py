from datetime import date

from pyspark.sql import functions as F

from reshapekit.operators.keys import find_key_collisions
from reshapekit.plans.postings import assign_account_keys, hash_key_splits
from reshapekit.sources.small_tables import create_inline_table
from tests.helpers import assert_rows_equal, at, write_archive


def make_posting(
    posting_id: int, account: int | None, day: float = 0, date_text: str | None = None
):
    return posting_id, account, None, date_text, None, None, None, at(day)


def test_key_collisions_ignore_duplicates_and_nulls(spark):
    rows = [
        (7, "14-1"),
        (7, "14-1"),
        (71, "4-1"),
        (714, "-1"),
        (8, "x"),
        (8, "x"),
        (None, "8x"),
    ]
    collisions_df = find_key_collisions(
        create_inline_table(spark, rows, "acc int, day string"), ["acc", "day"]
    )
    assert_rows_equal(
        collisions_df.select("acc", "day", "n_sharing"),
        [(7, "14-1", 3), (71, "4-1", 3), (714, "-1", 3)],
    )
    assert collisions_df.agg(
        F.count_distinct("key"), F.count_distinct("separated_key")
    ).first() == (1, 3)


def test_same_date_in_different_formats_produces_different_hash_keys(spark, tmp_path):
    date_variants = ["04/01/2025", "4-1-2025", " 4/1/2025 "]
    other_dates = [
        "4-1-2025",
        "01/04/2025",
        "4/1-2025",
        "31/02/2025",
        "31-2-2025",
        "",
        None,
    ]
    rows = [
        make_posting(n, 7, date_text=text)
        for n, text in enumerate(date_variants + other_dates)
    ]
    rows += [
        make_posting(100 + n, None, date_text=text)
        for n, text in enumerate(date_variants)
    ]
    splits_df = hash_key_splits(spark, write_archive(spark, tmp_path, postings=rows))
    assert_rows_equal(
        splits_df.drop("db_id"),
        [(7, text, date(2025, 1, 4), 3) for text in date_variants],
    )


def test_account_keys_are_stable_across_late_postings_and_reruns(spark, tmp_path):
    def assign_keys(*rows):
        archive = write_archive(spark, tmp_path, postings=list(rows))
        return assign_account_keys(spark, archive, output=str(tmp_path / "keys"))

    initial_keys = [(90, 1), (None, 2)]
    assert_rows_equal(
        assign_keys(make_posting(1, None, day=6), make_posting(2, 90, day=5)),
        initial_keys,
    )
    late_postings = [
        make_posting(3, 20, day=2),
        make_posting(4, 30, day=1),
        make_posting(5, None, day=0),
    ]
    for _ in range(2):
        assert_rows_equal(
            assign_keys(*late_postings), [*initial_keys, (30, 3), (20, 4)]
        )
