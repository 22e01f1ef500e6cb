"""Incremental secret scanning that scans each distinct text once per rule version.

Each document version maps to a blob, content-addressed by the SHA-256 of its text. A cache records
which rule versions each blob has been scanned with and their findings. A scan processes only the
uncached (blob, rule version) pairs, appends them, and joins the findings back to all paths of each
blob. A new crawl therefore scans only its new texts, and editing a rule reruns only that rule.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinwatch.llm.corpus import join_to_documents, text_or_empty
from kinwatch.operators.joins import lookup_join
from kinwatch.sources import files
from kinwatch.sources.scratch import Snapshot


@dataclass(frozen=True)
class Rule:
    """Detects a ``kind`` of secret: ``group`` of each leftmost, non-overlapping ``pattern`` match.

    Matches whose group has fewer than ``min_length`` characters are dropped. The pattern must be
    valid in both Python and RE2, which prefilters the texts; character classes are ASCII-only.
    With ``whole_match``, ``min_length`` still applies to the group, but the span covers the entire
    match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> int:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return xxhash.xxh3_64_intdigest(repr(astuple(self)).encode()) >> 1


# A value assigned to a credential-like name, a cloud access key id, and a long hexadecimal string.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented credential formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]{16,})*",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})", group=1),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", group=1, min_length=6),
)

RULES = BASE_RULES + FORMAT_RULES

_SCAN_CACHE_SCHEMA = (
    "blob_id binary, versions array<bigint>,"
    " findings array<struct<version: bigint, start: bigint, end: bigint>>"
)


class BlobScanCache:
    """A cache of scan results, stored in ``folder`` as one Parquet batch per scan.

    Incomplete batches are ignored, so an interrupted scan is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def entries(self) -> DataFrame:
        """Return the applied rule ``versions`` and their ``findings``, per scan and ``blob_id``."""
        batches = files.list_complete_subfolders(self._spark, self._folder)
        paths = [f"{self._folder}/{batch}" for batch in batches]
        return self._spark.read.schema(_SCAN_CACHE_SCHEMA).parquet(*paths)

    def scan(
        self,
        docs: DataFrame,
        path: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Return the ``path`` columns and the ``secrets`` in ``text`` for each row of ``docs``.

        Secrets are structs of ``kind``, ``start`` and exclusive ``end``, with offsets in code
        points, sorted by start and then by rule order. Null or empty text has no secrets. Paths
        may be null or duplicated: every input row produces one output row. Texts are never
        truncated, other columns are ignored, and empty input returns no rows.
        """
        texts = docs.select(
            F.struct(*path).alias("path"), text_or_empty().alias("text")
        )
        hashed_docs = texts.withColumns(
            {
                "blob_id": F.unhex(F.sha2("text", 256)),
                "row_key": F.xxhash64("path", "text"),
            }
        )
        paths = Snapshot(hashed_docs.drop("text")).rows
        self._scan_unseen(hashed_docs, paths, rules)

        secrets = Snapshot(self._secrets_by_blob(rules))
        joined = lookup_join(
            paths, secrets.rows, "blob_id", "left", max_table_rows=secrets.n_rows
        )
        return joined.select(
            "path.*", F.coalesce("secrets", F.array()).alias("secrets")
        )

    def _scan_unseen(
        self, hashed_docs: DataFrame, paths: DataFrame, rules: Sequence[Rule]
    ) -> None:
        """Scan one row per blob with its uncached rule versions, and cache the results."""
        cached_versions = F.flatten(F.collect_list("versions")).alias("met")
        blobs = paths.groupBy("blob_id").agg(F.min("row_key").alias("row_key"))
        history = blobs.join(
            self.entries().groupBy("blob_id").agg(cached_versions), "blob_id", "left"
        )
        missing_versions = F.array_except(
            _rule_versions(rules), F.coalesce("met", F.array())
        ).alias("versions")
        pending = Snapshot(
            history.select("row_key", missing_versions).filter("size(versions) > 0")
        )
        if pending.n_rows:
            n_values = pending.n_rows * (len(rules) + 4)
            unscanned = join_to_documents(
                hashed_docs, pending.rows, n_values, key="row_key"
            )
            scanned = unscanned.select("blob_id", "versions", "text").mapInArrow(
                lambda batches: map(partial(_apply_rules, rules), batches),
                _SCAN_CACHE_SCHEMA,
            )
            files.write_parquet(
                scanned, f"{self._folder}/scan-{uuid.uuid4().hex}", "errorifexists"
            )
        pending.discard()

    def _secrets_by_blob(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the sorted ``secrets`` of each blob that has findings for these rule versions."""
        findings = self.entries().select("blob_id", F.inline("findings"))
        ranked = findings.withColumn(
            "rank", F.array_position(_rule_versions(rules), F.col("version"))
        )
        kind = F.element_at(
            F.lit([rule.kind for rule in rules]), F.col("rank").cast("int")
        )
        ordered = F.sort_array(
            F.collect_set(F.struct("start", "rank", kind.alias("kind"), "end"))
        )
        secrets = F.transform(
            ordered,
            lambda finding: F.struct(
                *(finding[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )
        return (
            ranked.filter("rank > 0").groupBy("blob_id").agg(secrets.alias("secrets"))
        )


def redacted(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each of the ``secrets`` in ``text`` with ``mask``; overlapping spans share a mask."""

    def redact(text: str, spans: list[dict]) -> str:
        segments, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                segments += [text[cursor : span["start"]], mask]
            cursor = max(cursor, span["end"])
        return "".join(segments) + text[cursor:]

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [text and redact(text, row_spans) for text, row_spans in pairs], pa.string()
        )

    # Only texts that contain a secret are sent to Python.
    return F.coalesce(redact_udf(F.when(F.size(secrets) > 0, text), secrets), text)


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<bigint>")


def _apply_rules(rules: Sequence[Rule], blobs: pa.RecordBatch) -> pa.RecordBatch:
    """Scan each blob with its listed rule ``versions``, replacing ``text`` with ``findings``."""
    findings: list[list[tuple]] = [[] for _ in range(blobs.num_rows)]
    pending_versions = blobs["versions"].flatten().to_numpy()
    blob_indices = pc.list_parent_indices(blobs["versions"]).to_numpy()
    for rule in rules:
        version, pattern = rule.version, re.compile(rule.pattern, re.ASCII)
        rows = blob_indices[pending_versions == version]
        texts = (
            blobs["text"] if len(rows) == blobs.num_rows else blobs["text"].take(rows)
        )
        for hit in np.flatnonzero(pc.match_substring_regex(texts, rule.pattern)):
            findings[rows[hit]] += [
                (version, *match.span(0 if rule.whole_match else rule.group))
                for match in pattern.finditer(texts[hit].as_py())
                if match.end(rule.group) - match.start(rule.group) >= rule.min_length
            ]
    finding_type = pa.struct(
        [(name, pa.int64()) for name in ("version", "start", "end")]
    )
    findings_array = pa.array(findings, pa.list_(finding_type))
    return blobs.select(["blob_id", "versions"]).append_column(
        "findings", findings_array
    )
