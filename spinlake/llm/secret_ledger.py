"""Incremental secret scanning over file history, skipping content that was already scanned with the same rule.

Each file version is identified by the SHA-256 of its content, its *blob*. The ledger is a Parquet folder with a row
for each scanned (blob, rule version) pair, whether or not anything was found. A run scans the missing pairs, appends
them, and joins the findings back to every location that contains the blob. The ledger stores only offsets, never the
secrets themselves.

Each ledger row is valid on its own, so a partial append or concurrent runs cannot corrupt the ledger.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    element_at,
    inline,
    lit,
    lower,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from spinlake.llm.arrays import rechunk_batches
from spinlake.llm.corpus import pack_row, unpack_rows, text_or_empty
from spinlake.operators.joins import lookup_join
from spinlake.sources.folders import Folder
from spinlake.workspace import (
    materialize,
    release_shuffles,
    create_small_df,
    working_tables,
)

_LEDGER_SCHEMA = (
    "blob binary, rule_version string, spans array<struct<start: int, end: int>>"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class SecretRule(NamedTuple):
    """A regex rule that reports matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    Matches are leftmost and non-overlapping, and the group captures the secret. A finding spans only that group, or
    also its matched context if ``whole_match`` is set. Patterns use ASCII character classes and case folding, and
    must be valid in both Python and RE2.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def version(self) -> str:
        """Return an id that changes whenever the rule does, so that only edited rules are rerun."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )

    def find(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end of each finding as character offsets."""
        return [
            match.span(0 if self.whole_match else self.group)
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(self.group) - match.start(self.group) >= self.min_length
        ]


# Values assigned to credential-like names, access key ids and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus PEM private keys, signed JSON Web Tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", 1, 6),
)


class SecretLedger:
    """A scan ledger stored in the folder ``path``, which does not have to exist yet."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ):
        self.spark = spark
        self.path = path
        self.rules = {rule.version(): rule for rule in rules}

    def entries(self) -> DataFrame:
        """Return every scanned (``blob``, ``rule_version``) pair with the ``spans`` that were found."""
        if not Folder(self.spark, self.path).exists():
            return create_small_df(self.spark, [], _LEDGER_SCHEMA)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path)

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Scan the full ``text`` of each row for secrets. The other columns identify its location, such as a path.

        Returns one row per input row: the location columns, the hex ``blob``, and the ``findings`` (``kind``,
        ``start``, ``end``) sorted by start and then by rule order. The last two overwrite columns of the same name.
        Null text is treated as empty, duplicate rows get the same findings, and empty input leaves the ledger as is.
        Invalid UTF-8 is scanned and counted as replacement characters; the blob is the hash of the original bytes.
        """
        blob = unhex(sha2(text_or_empty(), 256)).alias("blob")
        # Blank out the text; the remaining fields identify the blob's location.
        location = pack_row().withField("text", lit(0)).alias("row")
        hashed_df = file_versions.select(location, blob, text_or_empty())
        self._scan_unseen(hashed_df)
        findings_df = lookup_join(
            hashed_df, self._findings(), "blob", "left"
        ).withColumns(
            {"blob": lower(F.hex("blob")), "findings": coalesce("findings", array())}
        )
        return unpack_rows(findings_df, "blob", "findings").drop("text")

    def _current(self) -> DataFrame:
        return self.entries().filter(col("rule_version").isin(*self.rules))

    def _scan_unseen(self, hashed_df: DataFrame) -> None:
        # Deduplicate to one location per blob before shuffling any text, and scan only that location's text.
        locations = hashed_df.select(
            "blob", "text", xxhash64(col("row").cast("string")).alias("place")
        )
        scanned_rules = (
            self._current()
            .groupBy("blob")
            .agg(collect_set("rule_version").alias("seen"))
        )
        missing_rules = array_except(
            lit(list(self.rules)), coalesce("seen", array())
        ).alias("missing")
        blobs = (
            locations.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(scanned_rules, "blob", "left")
        )
        with working_tables():
            pending_df = materialize(
                blobs.select("blob", "place", missing_rules).filter("size(missing) > 0")
            )
            if pending_df.isEmpty():
                return
            valid_text = make_valid_utf8("text").alias("text")
            texts = lookup_join(locations, pending_df, ["blob", "place"]).select(
                "blob", valid_text, "missing"
            )
            texts.mapInArrow(
                partial(_apply_rules, self.rules), _LEDGER_SCHEMA
            ).write.mode("append").parquet(self.path)
        release_shuffles(self.spark)

    def _findings(self) -> DataFrame:
        rule_index = array_position(lit(list(self.rules)), col("rule_version")).cast(
            "int"
        )
        kind = element_at(lit([rule.kind for rule in self.rules.values()]), rule_index)
        finding = struct(kind.alias("kind"), "start", "end").alias("finding")
        sorted_findings = sort_array(
            collect_set(struct("start", rule_index.alias("number"), finding))
        )
        spans = self._current().select("blob", "rule_version", inline("spans"))
        return spans.groupBy("blob").agg(sorted_findings["finding"].alias("findings"))


def _apply_rules(
    rules: dict[str, SecretRule], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches, 1 << 22):
        row_indices = pc.list_parent_indices(batch["missing"])
        rule_versions = batch["missing"].flatten()
        for version, rule in rules.items():
            pending = batch.take(row_indices.filter(pc.equal(rule_versions, version)))
            # Prefilter with one fast RE2 pass, so that Python only extracts offsets from texts that match.
            match_mask = pc.match_substring_regex(
                pending["text"], rule.pattern
            ).to_pylist()
            spans = [
                rule.find(pending["text"][i].as_py()) if has_match else []
                for i, has_match in enumerate(match_mask)
            ]
            yield pa.record_batch(
                {
                    "blob": pending["blob"],
                    "rule_version": pa.repeat(version, len(pending)),
                    "spans": pa.array(spans, _SPANS_TYPE),
                }
            )
