"""Secret scanning based on corpus-wide ownership frequency, using only built-in Spark functions.

Regex detectors find candidates, then distinct repositories and owners are counted per value hash. A value shared
by many owners is a copied example, while a random-looking value with a single owner is that owner's credential.
Classification never stages or shuffles document text or plaintext values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    floor,
    get,
    inline,
    least,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from jobmill.functions.core import let
from jobmill.llm.corpus import (
    replace_spans,
    document_key,
    span,
    merge_spans_by_document,
    text_bytes,
    sanitize_text,
    with_span_columns,
)
from jobmill.operators.keyed import skew_join
from jobmill.staging import stage


@dataclass(frozen=True)
class Detector:
    """Detects one kind of candidate: leftmost non-overlapping matches of ``pattern`` whose value matches ``accepts``.

    The value is capture group ``group``, which must end the match. A ``tentative`` kind is only reported when it
    is classified as a credential. A ``prefixed`` kind is recognized by its format, so its values need no digit.
    """

    kind: str
    pattern: str
    group: int = 0
    accepts: str = ""
    tentative: bool = False
    prefixed: bool = False


# Three general detectors, then publicly documented token prefixes, passwords in URLs, and mixed-case blobs.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        accepts="^.{6}",
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", prefixed=True),
    Detector("hex", "[0-9a-f]{24,}"),
    Detector(
        "vendor",
        r"(?<!\w)(?:gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}",
        tentative=True,
        prefixed=True,
    ),
    Detector("url", r"://[^\s:/@]+:([^\s/@]{6,})(?=@)", group=1, tentative=True),
    Detector(
        "opaque",
        "[A-Za-z0-9+_]{32,}",
        accepts="^(?=.*[a-z])(?=.*[A-Z])",
        tentative=True,
    ),
)

LIVE_VERDICTS = ("credential", "shared_credential")

# Common placeholders used instead of real values.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|your|xxxx|123456789"
)
# Hex-encoded MD5, SHA-1, SHA-256 and SHA-512 digests, as used for commit hashes and checksums.
_DIGEST_PATTERN = "^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9a-f]{128})$"


@dataclass(frozen=True)
class SecretScanConfig:
    """The detectors, the repository and owner columns, and the thresholds for classifying a value as an example."""

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 10
    example_owners: int = 5
    detectors: Sequence[Detector] = DETECTORS


def _prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums by recursive doubling, since a fold that appends would take quadratic time."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def accumulate(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(values)))), values, add_shifted
        )

    return let(numbers, accumulate)


def _looks_live(value: Column, prefixed: bool) -> Column:
    """Check that a value has letters, digits (unless ``prefixed``) and enough distinct characters, and is not a placeholder."""
    has_diverse_chars = size(array_distinct(split(value, ""))) >= least(
        lit(7), length(value) * 0.7
    )
    return (
        (value.rlike("[0-9]") | lit(prefixed))
        & value.rlike("[A-Za-z]")
        & has_diverse_chars
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _candidates(text: Column, detector: Detector, rank: int) -> Column:
    """Extract a detector's candidates, deriving offsets from the lengths of the matches and the gaps between them."""
    pattern = lit(detector.pattern)

    def build_candidate(match_info: Column) -> Column:
        value = match_info["value"]
        return struct(
            (match_info["end"] - length(match_info["match"])).alias("start"),
            lit(rank).alias("rank"),
            match_info["end"].alias("end"),
            lit(detector.kind).alias("kind"),
            span(
                match_info["byte_end"] - octet_length(value), match_info["byte_end"]
            ).alias("value_bytes"),
            sha2(value, 256).alias("value_sha256"),
            _looks_live(value, detector.prefixed).alias("looks_live"),
            (value.rlike(_DIGEST_PATTERN) & lit(not detector.group)).alias(
                "bare_digest"
            ),
            lit(detector.tentative).alias("tentative"),
        )

    def locate_candidates(matches: Column, segments: Column) -> Column:
        match_infos = arrays_zip(
            matches.alias("match"),
            (
                regexp_extract_all(text, pattern, detector.group)
                if detector.group
                else matches
            ).alias("value"),
            _prefix_sums(transform(segments, lambda segment: length(segment))).alias(
                "end"
            ),
            _prefix_sums(
                transform(segments, lambda segment: octet_length(segment))
            ).alias("byte_end"),
        )
        return transform(
            F.filter(
                match_infos,
                lambda match_info: match_info["value"].rlike(detector.accepts),
            ),
            build_candidate,
        )

    def extract_candidates(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        segments = zip_with(gaps, matches, lambda gap, match: concat(gap, match))
        return when(
            size(matches) > 0,
            let(
                segments,
                lambda bound_segments: locate_candidates(matches, bound_segments),
            ),
        ).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), extract_candidates)


def _find_candidates(docs: DataFrame, scan: SecretScanConfig) -> DataFrame:
    """Return ``document``, ``repository``, ``owner`` and ``candidates`` for each row."""
    ownership_cols = col(scan.repository).alias("repository"), col(scan.owner).alias(
        "owner"
    )
    texts = docs.select(document_key(), *ownership_cols, sanitize_text().alias("text"))
    candidate_cols = (
        _candidates(col("text"), detector, rank)
        for rank, detector in enumerate(scan.detectors)
    )
    return stage(texts.withColumn("candidates", concat(*candidate_cols)).drop("text"))


def _classify_candidates(scanned_df: DataFrame, scan: SecretScanConfig) -> DataFrame:
    """Return one row per reportable candidate, with its value's repository count, owner count and verdict."""
    candidates = scanned_df.select(
        "document", "repository", "owner", inline("candidates")
    )
    all_bare_digests = bool_and("bare_digest").alias("bare_digest")
    repository_stats = candidates.groupBy("value_sha256", "owner", "repository").agg(
        all_bare_digests
    )
    owner_stats = repository_stats.groupBy("value_sha256", "owner").agg(
        count("*").alias("count"), all_bare_digests
    )
    value_stats = owner_stats.groupBy("value_sha256").agg(
        F.sum("count").alias("n_repositories"),
        count("*").alias("n_owners"),
        all_bare_digests.alias("always_bare"),
    )
    is_example = (col("n_owners") >= scan.example_owners) & (
        col("n_repositories") >= scan.example_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(~col("looks_live"), "weak")
        .when(col("always_bare"), "digest")
        .when(col("n_owners") == 1, "credential")
        .otherwise("shared_credential")
    )
    classified_df = skew_join(
        candidates, value_stats, ["value_sha256"], "inner"
    ).withColumn("verdict", verdict)
    return classified_df.filter(~col("tentative") | col("verdict").isin(*LIVE_VERDICTS))


def find_secrets(
    docs: DataFrame, scan: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings``, sorted by start offset and then by detector.

    A finding has a ``kind``, the ``start`` and exclusive ``end`` of the match in code points, the hash of its
    value, that value's ``n_repositories`` and ``n_owners``, and a ``verdict``: ``example`` (widely copied),
    ``weak`` (does not look random), ``digest`` (formatted like a commit hash or checksum, and never used as a
    secret in the corpus), ``credential`` (one owner) or ``shared_credential`` (a few owners).

    Null text has no findings. Null counts as one owner and as one repository, and duplicate rows count once.
    """
    scanned_df = _find_candidates(docs, scan)
    finding = struct(
        "start",
        "rank",
        "end",
        "kind",
        "value_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
    )
    findings = (
        _classify_candidates(scanned_df, scan)
        .groupBy("document")
        .agg(sort_array(collect_set(finding)).alias("findings"))
    )
    findings_without_rank = transform(
        coalesce("findings", array()), lambda x: x.dropFields("rank")
    )
    report = skew_join(scanned_df.select("document"), findings, ["document"])
    return report.select("document.doc_id", findings_without_rank.alias("findings"))


def redact_secrets(
    docs: DataFrame,
    scan: SecretScanConfig = SecretScanConfig(),
    mask: str = "[REDACTED]",
    verdicts: Sequence[str] = LIVE_VERDICTS,
) -> DataFrame:
    """Mask the value of every finding in ``text`` whose verdict is in ``verdicts``. Null text stays null.

    By default, only credentials that look live are redacted. Adding ``weak`` also redacts plain-word passwords,
    but causes false positives on whatever follows "secret:" in prose or "token =" in code.
    """
    findings = _classify_candidates(_find_candidates(docs, scan), scan).filter(
        col("verdict").isin(*verdicts)
    )

    def redact_spans(spans: Column) -> dict[str, Column]:
        masked_text = replace_spans(text_bytes(), spans, mask).cast("string")
        return {"text": when(size(spans) > 0, masked_text).otherwise(col("text"))}

    return with_span_columns(
        docs, stage(merge_spans_by_document(findings, col("value_bytes"))), redact_spans
    )
