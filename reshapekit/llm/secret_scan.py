"""Incrementally scan all file versions for credentials, deduplicating by content hash."""

import hashlib
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reshapekit import storage
from reshapekit.functions.columns import as_columns
from reshapekit.llm.common.batches import sliced_udf
from reshapekit.llm.common.rows import text_digest, text_or_empty
from reshapekit.sources.small_tables import create_inline_table


class Rule(NamedTuple):
    """A detection rule that reports the span of ``group`` in each leftmost, non-overlapping match.

    A match is dropped if its ``length_group``, by default ``group``, is shorter than
    ``min_length``. The pattern must be compatible with both RE2, used as a fast prefilter, and
    Python's ``re``. Character classes and case folding cover ASCII only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    length_group: int | None = None

    @property
    def version(self) -> str:
        """A hash that changes whenever any field of the rule changes."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end offset of each secret, in code points."""
        length_group = self.group if self.length_group is None else self.length_group
        return [
            match.span(self.group)
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(length_group) - match.start(length_group) >= self.min_length
        ]


# Credential assignments (including the keyword), access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        length_group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of some widely used credentials.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    Rule("bearer", r"\b[Bb]earer +([A-Za-z0-9._~+/-]{24,}=*)", group=1),
    Rule(
        "url_password",
        r"[a-z]://[^\x00-\x20/:@]+:([^\x00-\x20/@]+)@",
        group=1,
        min_length=3,
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_FINDINGS_TYPE = "array<struct<rule: string, start: int, end: int>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"


class ScanLedger:
    """Tracks which rule versions have been run on which *blobs*, and their findings.

    A blob is a text identified by its SHA-256. The ledger is stored in ``folder`` and holds offsets,
    never the secrets themselves. Each scan writes a subfolder that is ignored until marked complete,
    so a failed scan is safe to retry. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def scan(
        self,
        versions: DataFrame,
        path: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = DEFAULT_RULES,
    ) -> DataFrame:
        """Find secrets in each row's ``text``, skipping (blob, rule) pairs already scanned.

        ``path`` names the columns that identify a text's location, such as a file and a commit.
        They may be NULL or non-unique: every row gets the findings of its own text, and a NULL text
        has none. Returns those columns, ``blob`` and ``findings``: structs of ``kind``, ``start``
        and ``end``, sorted by start and then by position in ``rules``.
        """
        hashed_df = versions.select(
            F.struct(*as_columns(path)).alias("path"),
            text_digest().alias("blob"),
            text_or_empty().alias("text"),
        )
        paths_df = storage.materialize(hashed_df.drop("text"), "addresses")
        self._scan_unseen(hashed_df, paths_df, rules)

        # Blobs without findings are excluded from the join; Spark splits skewed blob keys.
        findings_df = storage.materialize(self._findings(rules), "findings")
        return paths_df.join(findings_df, "blob", "left").select(
            "path.*", "blob", F.coalesce("findings", F.array()).alias("findings")
        )

    def read(self) -> DataFrame:
        """Return one row per blob and scan: ``blob``, ``rules`` (versions run) and ``findings``."""
        folders = storage.glob_folders(self._spark, f"{self._folder}/scan-*")
        completed = [
            folder for folder in folders if storage.is_finished(self._spark, folder)
        ]
        if not completed:
            return create_inline_table(self._spark, [], _LEDGER_SCHEMA)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(*completed)

    def _scan_unseen(
        self, hashed_df: DataFrame, paths_df: DataFrame, rules: Sequence[Rule]
    ) -> None:
        scanned_df = (
            self.read()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("run"))
        )
        pending = F.array_except(
            F.lit([rule.version for rule in rules]), F.coalesce("run", F.array())
        )
        with storage.Scratch(self._spark, "unseen") as scratch:
            # Pick one path per blob, so duplicates are neither shuffled to one task nor scanned.
            pending_df, metrics = scratch.store_measured(
                paths_df.groupBy("blob")
                .agg(F.min("path").alias("path"))
                .join(scanned_df, "blob", "left")
                .select("blob", "path", pending.alias("rules"))
                .filter(F.size("rules") > 0),
                blobs=F.count("*"),
            )
            if not metrics["blobs"]:
                return
            texts_df = hashed_df.join(pending_df, ["blob", "path"]).dropDuplicates(
                ["blob", "path"]
            )
            scan_udf = sliced_udf(
                lambda texts, pending: _apply_rules(rules, texts, pending),
                _FINDINGS_TYPE,
            )
            findings = scan_udf(F.make_valid_utf8("text"), "rules").alias("findings")
            folder = f"{self._folder}/scan-{uuid.uuid4().hex}"
            texts_df.select("blob", "rules", findings).write.parquet(folder)
            storage.mark_finished(self._spark, folder)

    def _findings(self, rules: Sequence[Rule]) -> DataFrame:
        """Return each blob's sorted findings for ``rules``, ignoring other rule versions."""
        rank = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule")
        ).cast("int")
        kinds = F.lit([rule.kind for rule in rules])
        sorted_findings = F.array_sort(F.collect_set(F.struct("start", "rank", "end")))
        findings_with_kind = F.transform(
            sorted_findings,
            lambda finding: F.struct(
                F.element_at(kinds, finding["rank"]).alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            ),
        )
        return (
            self.read()
            .select("blob", F.inline("findings"))
            .withColumn("rank", rank)
            .filter(F.col("rank") > 0)
            .groupBy("blob")
            .agg(findings_with_kind.alias("findings"))
        )


def _apply_rules(
    rules: Sequence[Rule], texts: pa.Array, pending_versions: pa.Array
) -> pa.Array:
    """Scan each text with its pending rule versions and return the findings."""
    findings = [[] for _ in range(len(texts))]
    versions = pending_versions.flatten()
    parent_indices = pc.list_parent_indices(pending_versions)
    for rule in rules:
        rows = parent_indices.filter(pc.equal(versions, rule.version))
        candidate_rows = rows.filter(
            pc.match_substring_regex(texts.take(rows), rule.pattern)
        )
        for row in np.asarray(candidate_rows):
            findings[row] += [
                (rule.version, *span) for span in rule.spans(texts[row].as_py())
            ]
    finding_type = pa.struct(
        {"rule": pa.string(), "start": pa.int32(), "end": pa.int32()}
    )
    return pa.array(findings, pa.list_(finding_type))
