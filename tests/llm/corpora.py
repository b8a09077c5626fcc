"""Small synthetic test corpora and pure-Python reference implementations."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshapekit.sources.small_tables import create_inline_table

SYLLABLES = ["ka", "lo", "Mi", "nu", "pré", "ßo", "ta", "vi", "𝔷", "日本"]
COMMON_WORDS = ["the", "a", "is", "of", "and"]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row copies n size count block score digest label rate target kept blob path".split()


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words, about a third of which are stop words."""
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    result = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(result) + 1)
        result[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(result)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Build NULL, empty, blank and long texts, duplicate rows and ids, and NULL and extreme ids."""
    rng = random.Random(1)
    duplicate_text = random_text(rng, 30)
    long_text = random_text(rng, 20_000)
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "\x00 ▁",
        long_text,
        long_text + " end",
    ]
    texts += ["x" * 5000, "ab " * 2000, duplicate_text]
    rows = list(enumerate(texts, first_id))
    rows += [
        rows[-1],
        (first_id + 50, random_text(rng, 20)),
        (first_id + 50, random_text(rng, 20)),
    ]
    return rows + [
        (None, duplicate_text),
        (None, None),
        (-(2**62), "far below"),
        (2**62, "far below"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema_suffix: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that every operator must tolerate."""
    df = create_inline_table(
        spark, rows, f"doc_id long, text string{schema_suffix}"
    ).repartition(3)
    extra_cols = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        {**extra_cols, "a.b": F.create_map(F.lit("k"), F.lit(None).cast("int"))}
    )


def tokens(text: str | None) -> list[str]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def similar_pairs(
    sets: Iterable[tuple[int | None, set]], threshold: float
) -> list[tuple]:
    """Return ``(id_a, id_b, similarity)`` for all pairs that meet the Jaccard ``threshold``."""
    valid_sets = sorted(
        ((n, s) for n, s in sets if n is not None and s), key=lambda row: row[0]
    )
    min_similarity = Fraction(str(threshold))
    return [
        (a, b, overlap / (len(x) + len(y) - overlap))
        for (a, x), (b, y) in combinations(valid_sets, 2)
        if a != b
        and (overlap := len(x & y))
        and overlap >= min_similarity * (len(x) + len(y) - overlap)
    ]


def find_connected_components(pairs: Iterable[tuple]) -> dict[int, int]:
    """Map each id in ``pairs`` to the minimum id of its connected component."""
    components: dict[int, set] = {}
    for a, b, *_ in pairs:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}
