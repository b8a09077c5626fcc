"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage
but the last preserves its input columns, regardless of their names. NULL text is treated as an
empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from reshapekit.llm import jobs
from reshapekit.llm.dedup.exact import DigestIndex
from reshapekit.llm.dedup.jaccard_join import drop_near_duplicates
from reshapekit.llm.mixing import cyclic_weights, mix_sources
from reshapekit.llm.scoring.toxicity import fit_toxicity
from reshapekit.storage import materialize, working_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier fitted on the corpus's labelled examples."""
    labels = jobs.read_training_labels(spark, sf_dir, "toxic")
    return fit_toxicity(jobs.read_documents(spark, sf_dir), labels).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id."""
    return DigestIndex(spark, working_folder(spark, "index")).deduplicate(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of the word count. Repeated rows keep their id."""
    weights = cyclic_weights(docs, jobs.MIX_WEIGHTS)
    return mix_sources(docs, weights, jobs.MIX_BUDGET, jobs.MIX_MAX_COPIES)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``piece_ids``, ``n_pieces`` and a ``round_trip`` check."""
    return jobs.encode_and_verify(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet."""
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
