"""Incremental secret scanning across all file versions, implemented in Spark SQL.

Content is addressed by its SHA-256 (the *blob*), and each rule is versioned by a hash of its definition.
A ledger records the scanned (blob, rule) pairs and their findings. Each run scans only the missing
pairs, so unchanged files, copies and reverts are skipped, and changing a rule triggers a rescan with
that rule only. The ledger stores match offsets, never the secrets themselves.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_like,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from parcelclock.llm.documents import text_or_empty
from parcelclock.llm.spread import repartition_small_input, salted_join
from parcelclock.paths import Folder, resolve_job_folder, materialize, workspace


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. Findings span whole matches, which are leftmost and non-overlapping.

    Attributes:
        pattern: A Java regular expression that must not match the empty string.
        shortest: Minimum length of capture group ``group``; shorter captures are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)


class ScanLedger:
    """Scan history with one folder per run. A run is visible once its commit marker is written."""

    _SCHEMAS = {
        "scanned": "blob binary, rules array<string>",
        "findings": "blob binary, rule string, start long, end long",
    }
    _MARKER = "_COMMITTED"

    def __init__(self, spark: SparkSession, folder: Folder | None = None):
        self.spark = spark
        self.folder = resolve_job_folder(spark, "secret-ledger", folder)

    def scanned(self) -> DataFrame:
        """Return the versions of the ``rules`` applied to each ``blob`` in each run."""
        return self._read("scanned")

    def findings(self) -> DataFrame:
        """Return the match offsets for each ``blob`` and ``rule``."""
        return self._read("findings")

    def add(self, scanned: DataFrame, findings: DataFrame) -> None:
        """Write and commit a run. If it is interrupted, the next run rescans the same pairs."""
        run_folder = self.folder / f"run-{uuid.uuid4().hex}"
        findings.write.parquet(str(run_folder / "findings"))
        scanned.write.parquet(str(run_folder / "scanned"))
        (run_folder / self._MARKER).write_text()

    def _read(self, table: str) -> DataFrame:
        paths = [
            str(self.folder / run / table)
            for run in self.folder.folders_with(self._MARKER)
        ]
        return self.spark.read.schema(self._SCHEMAS[table]).parquet(*paths)


def scan_secrets(
    file_versions: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    ledger: ScanLedger | None = None,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Scan the ``text`` of each file version for secrets and update the ledger.

    Returns one row per input row: ``path`` (a struct of ``key_cols``, such as file and commit),
    ``blob`` and ``spans``. Spans are (``kind``, ``start``, ``end``) in code points, end exclusive,
    sorted by start and then by rule order. Null text is treated as empty and has no spans; long texts
    are scanned in full. Keys may be null or duplicated. A new ledger is created if none is given.
    """
    spark = file_versions.sparkSession
    ledger = ledger or ScanLedger(spark)
    texts = file_versions.select(
        struct(*key_cols).alias("path"), text_or_empty().alias("text")
    )
    blobs = repartition_small_input(texts).withColumn("blob", unhex(sha2("text", 256)))
    manifest = blobs.select("path", "blob", monotonically_increasing_id().alias("row"))
    manifest = materialize(manifest, "blob-manifest")

    with workspace(spark) as store:
        unscanned = store(_find_unscanned_blobs(manifest, ledger, rules))
        if not unscanned.isEmpty():
            # Fetch each blob from a single path, so that its duplicates are not shuffled to one task.
            blobs_to_scan = blobs.withColumn("holder", xxhash64("path")).join(
                unscanned, ["blob", "holder"]
            )
            ledger.add(
                unscanned.select("blob", "rules"), _scan_blobs(blobs_to_scan, rules)
            )

    findings = salted_join(
        manifest, _load_spans_by_blob(ledger, rules), "blob", salt_by="row", how="left"
    )
    return findings.select(
        "path",
        lower(F.hex("blob")).alias("blob"),
        coalesce("spans", array()).alias("spans"),
    )


def _find_unscanned_blobs(
    manifest: DataFrame, ledger: ScanLedger, rules: Sequence[Rule]
) -> DataFrame:
    """Return each ``blob`` with pending ``rules``, and the hash of a path to read it from (``holder``)."""
    scanned = (
        ledger.scanned()
        .groupBy("blob")
        .agg(flatten(collect_set("rules")).alias("seen"))
    )
    pending_rules = array_except(
        lit([rule.version for rule in rules]), coalesce("seen", array())
    )
    return (
        manifest.groupBy("blob")
        .agg(F.min(xxhash64("path")).alias("holder"))
        .join(scanned, "blob", "left")
        .select("blob", "holder", pending_rules.alias("rules"))
        .filter("size(rules) > 0")
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply each blob's pending rules. End offsets are the running sum of gap and match lengths."""
    matches_by_rule = [
        struct(lit(rule.version).alias("rule"), _rule_matches(rule).alias("matches"))
        for rule in rules
    ]
    matches = (
        blobs.select("blob", inline(array(*matches_by_rule)))
        .select("blob", "rule", posexplode("matches").alias("number", "match"))
        .select("blob", "rule", "number", "match.*")
        .distinct()
    )
    running_window = Window.partitionBy("blob", "rule").orderBy("number")
    with_offsets = matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(running_window)
    )
    return with_offsets.filter("counts").selectExpr(
        "blob", "rule", "end - length AS start", "end"
    )


def _rule_matches(rule: Rule) -> Column:
    """Return each match's preceding ``gap``, ``length`` and validity (``counts``), or null if none."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )
    matches = transform(
        F.filter(parts, lambda part: part.whole.isNotNull()),
        lambda part: struct(
            length(part.gap).alias("gap"),
            length(part.whole).alias("length"),
            (length(part.secret) >= rule.shortest).alias("counts"),
        ),
    )
    return when(
        array_contains("rules", rule.version) & regexp_like("text", pattern), matches
    )


def _load_spans_by_blob(ledger: ScanLedger, rules: Sequence[Rule]) -> DataFrame:
    """Load each blob's spans for the current rule versions, across all runs."""
    rank = array_position(lit([rule.version for rule in rules]), col("rule")).cast(
        "int"
    )
    kinds = lit([rule.kind for rule in rules])
    spans = transform(
        sort_array(collect_set(struct("start", "rank", "end"))),
        lambda span: struct(
            element_at(kinds, span.rank).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    current_findings = ledger.findings().withColumn("rank", rank).filter("rank > 0")
    return current_findings.groupBy("blob").agg(spans.alias("spans"))
