"""Incremental secret scanning, backed by a ledger so the same rule never scans the same content twice.

Each file version is a blob, content-addressed by the SHA-256 of its text. The ledger records which rule versions
have scanned each blob and where they matched. A run scans only the missing (blob, rule version) pairs, and findings
are joined back to every path and version with that content. The ledger stores match offsets, never secret values.
"""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, expr

from platewise.folders import Folder
from platewise.functions.columns import literal, aliased_columns
from platewise.llm.expressions import CONTENT_HASH, TEXT
from platewise.scaling.checkpoints import Steps, stored_copy
from platewise.scaling.joins import broadcast_if_small, is_broadcastable

_MATCHES_TYPE = "ARRAY<STRUCT<rule: STRING, start: BIGINT, end: BIGINT>>"
_LEDGER_SCHEMA = f"blob BINARY, rules ARRAY<STRING>, matches {_MATCHES_TYPE}"


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. ``pattern`` must be valid in both RE2 and Python's ``re``.

    Capture group ``group`` is reported if it has at least ``min_length`` characters. If ``measured_group`` is set,
    the length check applies to that group instead.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0
    measured_group: int | None = None

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.pattern}/{self.min_length}/{self.group}"
        if self.measured_group is not None:
            definition += f":{self.measured_group}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def accepts(self, match: re.Match) -> bool:
        """Return whether the match satisfies ``min_length``."""
        start, end = match.span(
            self.group if self.measured_group is None else self.measured_group
        )
        return end - start >= self.min_length


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT, min_length=8, measured_group=2),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Match a key through its END line, including headers, escapes and quotes. Truncated keys match as far as possible.
_KEY_BEGIN = r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----"
_KEY_BODY_COMPLETE = r"[^-]*(?:-{1,4}[^-]+)*-----END [A-Z0-9 ]+-----"
_KEY_BODY_TRUNCATED = r"(?:(?:\s|\\[rn])+[A-Za-z-]+: [^\r\n\\]*)*[A-Za-z0-9+/=\\\s]*"
# The second alternative consumes non-JWT sequences, which would otherwise be rescanned from every "eyJ" in them.
_JWT = r"\b(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})|\beyJ[\w-]*"

DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", f"{_KEY_BEGIN}(?:{_KEY_BODY_COMPLETE}|{_KEY_BODY_TRUNCATED})"
    ),
    SecretRule("web_token", _JWT, min_length=1, group=1),
    SecretRule("bearer", r"\bBearer ([A-Za-z0-9._~+/-]{32,}=*)", group=1),
    SecretRule("url_password", r"://[^ \t\r\n/:@]+:([^ \t\r\n/:@]{4,})@", group=1),
    SecretRule(
        "service_token",
        r"\b(gh[opsur]_[A-Za-z0-9]{30,}|xox[abprs]-[A-Za-z0-9-]{20,}|[rs]k_live_\w{16,})",
    ),
)


class SecretLedger:
    """An append-only Parquet table of scan results, stored in ``folder``.

    Each row is a self-contained result for one blob, so interrupted or concurrent runs leave the ledger valid.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.rules = tuple(dict.fromkeys(rules))
        self._versions = (
            f"array({', '.join(literal(rule.version) for rule in self.rules)})"
        )
        Folder(spark, folder).create()

    def entries(self) -> DataFrame:
        """Return one row per ``blob`` and run, with the ``rules`` applied and their ``matches``."""
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.folder)

    def scan(self, df: DataFrame) -> int:
        """Scan each full ``text`` with any rules not yet applied to it. Return the number of new (blob, rule) pairs."""
        blobs_df = df.selectExpr(f"{CONTENT_HASH} AS blob", f"{TEXT} AS text")
        applied_rules_df = (
            self.entries()
            .groupBy("blob")
            .agg(*aliased_columns(seen="flatten(collect_set(rules))"))
        )
        missing_rules_expr = (
            f"array_except({self._versions}, coalesce(seen, array())) AS rules"
        )
        missing_rules_df = (
            blobs_df.select("blob")
            .distinct()
            .join(applied_rules_df, "blob", "left")
            .selectExpr("blob", missing_rules_expr)
        )
        with Steps(self.spark) as steps:
            pending_df = steps.store(missing_rules_df.where("size(rules) > 0"))
            n_pairs = pending_df.selectExpr("coalesce(sum(size(rules)), 0)").first()[0]
            if n_pairs:
                # When few blobs are pending, a broadcast semi join avoids shuffling those already scanned.
                if is_broadcastable(pending_df) and not self.entries().isEmpty():
                    blobs_df = blobs_df.join(
                        broadcast(pending_df.select("blob")), "blob", "semi"
                    )
                # Deduplication also runs map-side, so a very common blob is shuffled only once per task.
                to_scan_df = blobs_df.dropDuplicates(["blob"]).join(
                    pending_df.hint("merge"), "blob"
                )
                scanned_df = to_scan_df.select(
                    "blob",
                    "rules",
                    _make_scanner(self.rules)("text", "rules").alias("matches"),
                )
                scanned_df.write.mode("append").parquet(self.folder)
        return n_pairs

    def with_findings(self, df: DataFrame) -> DataFrame:
        """Update the ledger, then add each row's ``blob`` hash and its ``findings`` for the current rules.

        Each finding has a ``kind`` and the ``start`` and exclusive ``end`` of the rule's capture group, in code
        points. Each rule reports its leftmost non-overlapping matches. Findings are sorted by start, then by rule
        order. Null text is treated as empty. All rows are returned, including duplicates. Other columns, such as
        paths and revisions, may be null and are preserved unless an output column has the same name.
        """
        self.scan(df)
        rule_index_expr = f"int(array_position({self._versions}, rule)) AS place"
        matches_df = (
            self.entries()
            .selectExpr("blob", "inline(matches)")
            .selectExpr("*", rule_index_expr)
            .where("place > 0")
        )
        kinds_expr = f"array({', '.join(literal(rule.kind) for rule in self.rules)})"
        finding_expr = f"named_struct('kind', element_at({kinds_expr}, m.place), 'start', m.start, 'end', m.end)"
        findings_expr = f"transform(sort_array(collect_set(struct(start, place, end))), m -> {finding_expr})"
        findings_df = broadcast_if_small(
            stored_copy(
                matches_df.groupBy("blob").agg(*aliased_columns(findings=findings_expr))
            )
        )
        hashed_df = df.drop("findings").withColumn("blob", expr(CONTENT_HASH))
        return hashed_df.join(findings_df, "blob", "left").withColumn(
            "findings", expr("coalesce(findings, array())")
        )


def _make_scanner(rules: Sequence[SecretRule]):
    """Build a UDF that takes a text and its pending rule versions and returns the matches."""
    match_type = pa.struct(
        {"rule": pa.string(), "start": pa.int64(), "end": pa.int64()}
    )

    @arrow_udf(_MATCHES_TYPE)
    def scan(texts: pa.Array, pending_rules: pa.Array) -> pa.Array:
        matches_by_row = [[] for _ in range(len(texts))]
        pending_versions = pending_rules.flatten()
        row_indices = pc.list_parent_indices(pending_rules)
        for rule in rules:
            version, pattern = rule.version, re.compile(rule.pattern, re.ASCII)
            rows = row_indices.filter(pc.equal(pending_versions, version))
            # Prefilter with RE2, which is much faster on non-matching text but cannot enumerate matches here.
            has_match = pc.match_substring_regex(
                texts if len(rows) == len(texts) else texts.take(rows), rule.pattern
            )
            for row in np.asarray(rows.filter(has_match)):
                valid_matches = filter(
                    rule.accepts, pattern.finditer(texts[row].as_py())
                )
                matches_by_row[row] += [
                    (version, *match.span(rule.group)) for match in valid_matches
                ]
        return pa.array(matches_by_row, pa.list_(match_type))

    return scan
