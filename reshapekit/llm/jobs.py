"""Predefined jobs that run on a *corpus directory* containing two Parquet tables.

``documents.parquet`` has ``doc_id``, ``text`` and ``source``. ``labels.parquet`` has ``doc_id``
and the 0/1 labels ``quality`` and ``toxic`` for a subset of documents. Each job applies one
operator to the corpus and returns one row per document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reshapekit.llm.common.labels import in_fold
from reshapekit.llm.dedup.exact import DigestIndex
from reshapekit.llm.dedup.jaccard_join import jaccard_components
from reshapekit.llm.dedup.spotsigs import SpotSigs
from reshapekit.llm.dedup.substrings import remove_duplicate_substrings
from reshapekit.llm.mixing import cyclic_weights, plan_mix
from reshapekit.llm.scoring.language_model import score_texts
from reshapekit.llm.scoring.quality import fit_quality
from reshapekit.llm.scoring.toxicity import fit_toxicity
from reshapekit.llm.secret_scan import BASE_RULES, ScanLedger
from reshapekit.llm.tokenizing.unigram import UnigramTokenizer
from reshapekit.llm.tokenizing.vocabulary import read_vocabulary
from reshapekit.storage import working_folder

# Source mixing settings: weights assigned round-robin, the word budget as a multiple of the
# corpus size, and the maximum number of copies per document.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``doc_id`` and the column ``name`` as ``label``, excluding the 20% holdout set."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter(~_is_held_out()).select("doc_id", F.col(name).alias("label"))


def encode_and_verify(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Tokenize texts and return ``doc_id``, ``piece_ids``, ``n_pieces`` and a round-trip check."""
    encoding = UnigramTokenizer(read_vocabulary(model)).encode_checked("text")
    encoded = docs.select("doc_id", encoding.alias("checked")).select(
        "doc_id", "checked.*"
    )
    n_pieces = F.size("piece_ids").cast("long").alias("n_pieces")
    return encoded.select("doc_id", "piece_ids", n_pieces, "round_trip")


def encode_pieces(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Encode every text as SentencePiece ids and decode them to check that encoding is lossless."""
    return encode_and_verify(read_documents(spark, data_dir), model)


def group_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with near-duplicate body text, ignoring boilerplate such as menus."""
    return SpotSigs().near_duplicates(read_documents(spark, data_dir))


def scan_secrets(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Scan for credentials. Given the ``ledger`` of a previous run, only new content is scanned.

    ``spans`` lists every finding as ``kind:start:end``. The counts and ``base_sha256``, a digest
    of such a list, cover the base rules only, so they stay comparable when rules are added.
    """
    ledger = ScanLedger(spark, ledger or working_folder(spark, "ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return ledger.scan(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_components(read_documents(spark, data_dir), width=4, threshold=0.85)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and report the labelled examples that each score is based on."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return _predictions(docs, model.assess("text"), threshold=0.5)


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and summarize the result per document."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a language model trained on 6/7 of the corpus."""
    return score_texts(read_documents(spark, data_dir), train=~in_fold(2, 7)).select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits",
        "bits_per_byte",
    )


def balance_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with the target source weights."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(docs, cyclic_weights(docs, MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_COPIES)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quality and report the passage that contributes most to each score."""
    docs = read_documents(spark, data_dir)
    model = fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    return _predictions(docs, model.assess("text"), threshold=0.3)


def mark_exact_copies(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Mark one document to keep per distinct text. Pass ``index`` to deduplicate across runs."""
    index = DigestIndex(spark, index or working_folder(spark, "index"))
    dedup_results = index.add(read_documents(spark, data_dir))
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def _is_held_out() -> Column:
    return in_fold(0, 5)


def _predictions(docs: DataFrame, model_output: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", model_output.alias("assessed")).select(
        "doc_id", "assessed.*"
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    detail_cols = scored.columns[2:]
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, *detail_cols
    )
