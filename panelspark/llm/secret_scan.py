"""Detect and redact credentials, including multi-part credentials.

Strong patterns are reported on their own. Weak patterns, such as a user name, a host or a short password, are common
and matter only as parts of a credential. An interval join links each secret to nearby identifiers and endpoints in the
same scope, and a weak candidate is reported only if it has such a link. A scope ends at a blank line or at a
``[section]`` heading.

Most texts contain no credentials and are skipped by a few cheap prefilters. Only match offsets are shuffled during the
scan. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.frames import resolve_column, unique_column_name
from panelspark.workspace import stage

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"


@dataclass(frozen=True)
class SecretPattern:
    """A rule for leftmost, non-overlapping matches of ``lead + value`` whose value also matches ``must_have``.

    ``sign`` is a cheaper prefilter regex that must match any text the full pattern matches. Patterns that share a
    prefilter are ruled out in one pass.
    """

    name: str
    role: str
    is_strong: bool
    lead: str
    value: str
    must_have: str = ""
    sign: str = ""

    @property
    def pattern(self) -> str:
        """The regular expression for the full match."""
        return f"{self.lead}(?:{self.value})"


def _assignment_pattern(names: str) -> str:
    return rf"""(?i:{names})["']?\x20*[:=]\x20*["']?"""


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_PASSWORD_ALIASES = "pwd|passphrase|(?<![a-z])pass"
_PLAIN_VALUE_CHARS = "A-Za-z0-9+/_.=-"
_BASE64 = "[A-Za-z0-9+/]"
_ANY_VALUE = r"""[^\s"',;]+"""
_URL = r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""
_IP_ADDRESS = r"\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]{1,5})?\b"

# Prefilters: "=" or ":" after a secret key name, quote or space; and 20 consecutive characters in the range "+" to "z".
_ASSIGNMENT_PREFILTER = (
    rf"""[:=](?<=(?i:{_SECRET_NAMES}|{_PASSWORD_ALIASES}|["'\x20]).)"""
)
_LONG_TOKEN_PREFILTER = "[+-z]{20}"

SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        SECRET,
        True,
        _assignment_pattern(_SECRET_NAMES),
        f"[{_PLAIN_VALUE_CHARS}]+",
        ".{6}",
        _ASSIGNMENT_PREFILTER,
    ),
    SecretPattern(
        "access", IDENTIFIER, True, "", "AKIA[A-Z0-9]{16,}", sign=_LONG_TOKEN_PREFILTER
    ),
    SecretPattern("hex", SECRET, True, "", "[0-9a-f]{24,}", sign=_LONG_TOKEN_PREFILTER),
    SecretPattern(
        "phrase",
        SECRET,
        False,
        _assignment_pattern(_SECRET_NAMES),
        _ANY_VALUE,
        f"^.{{1,5}}$|[^{_PLAIN_VALUE_CHARS}]",
        _ASSIGNMENT_PREFILTER,
    ),
    SecretPattern(
        "pass",
        SECRET,
        False,
        _assignment_pattern(_PASSWORD_ALIASES),
        _ANY_VALUE,
        sign=_ASSIGNMENT_PREFILTER,
    ),
    SecretPattern("url_pass", SECRET, False, r"://[^\s:/@]++:", r"[^\s/@]++(?=@)"),
    SecretPattern(
        "key",
        SECRET,
        False,
        "",
        f"(?<!{_BASE64}){_BASE64}{{40}}(?!{_BASE64})",
        "^(?=.*[a-z]).+[A-Z+/]",
        _LONG_TOKEN_PREFILTER,
    ),
    SecretPattern(
        "user",
        IDENTIFIER,
        False,
        _assignment_pattern("user(?:_?name|_?id)?|uid|login|account|client_?id"),
        _ANY_VALUE,
    ),
    SecretPattern(
        "host",
        ENDPOINT,
        False,
        _assignment_pattern("host(?:name)?|server|endpoint"),
        _ANY_VALUE,
    ),
    SecretPattern("address", ENDPOINT, False, "", f"{_URL}|{_IP_ADDRESS}"),
    SecretPattern(
        "boundary",
        BOUNDARY,
        False,
        "",
        r"\n[\t\r ]*+(?=\n|\[[^\]\n]{1,80}\][\t\r ]*\n)",
    ),
)

STRONG_PATTERN_NAMES = tuple(spec.name for spec in SECRET_PATTERNS if spec.is_strong)


def _lookup_pattern_field(field: str) -> Column:
    return F.lit([getattr(spec, field) for spec in SECRET_PATTERNS])[F.col("kind")]


def _may_contain_secret(text: Column) -> Column:
    """Return whether the text matches a strong or ``SECRET``-role pattern. Other texts cannot produce findings."""
    conditions_by_prefilter = defaultdict(list)
    for spec in SECRET_PATTERNS:
        if spec.is_strong or spec.role == SECRET:
            conditions_by_prefilter[spec.sign].append(text.rlike(spec.pattern))
    predicates = (
        text.rlike(prefilter) & reduce(or_, conditions)
        for prefilter, conditions in conditions_by_prefilter.items()
    )
    return F.coalesce(reduce(or_, predicates), F.lit(False))


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return ``doc, kind, start, end, end_byte, value_bytes, match_start`` for each match in the prefiltered texts."""
    texts = texts.where(_may_contain_secret(F.col("text")))
    matches_by_kind = F.array(
        *(
            F.regexp_extract_all("text", F.lit(spec.pattern), 0)
            for spec in SECRET_PATTERNS
        )
    )
    matches = texts.select(
        "doc", "text", F.posexplode(matches_by_kind).alias("kind", "matches")
    ).where(F.size("matches") > 0)

    # regexp_extract_all doesn't return offsets, so derive them from a running sum of gap and match lengths.
    gaps = F.slice(
        F.split("text", _lookup_pattern_field("pattern")), 1, F.size("matches")
    )
    gap_match_pairs = F.posexplode(
        F.arrays_zip(gaps.alias("gap"), F.col("matches").alias("match"))
    )
    gap = F.col("step.gap")
    match = F.col("step.match")
    value = F.regexp_replace(
        match, F.concat(F.lit("^"), _lookup_pattern_field("lead")), F.lit("")
    )
    match_lengths = matches.select(
        "doc", "kind", gap_match_pairs.alias("number", "step")
    ).select(
        "doc",
        "kind",
        "number",
        F.length(value).alias("length"),
        F.length(match).alias("match_length"),
        (F.length(gap) + F.length(match)).alias("advance"),
        (F.octet_length(gap) + F.octet_length(match)).alias("byte_advance"),
        F.octet_length(value).cast("long").alias("value_bytes"),
        F.rlike(value, _lookup_pattern_field("must_have")).alias("is_valid"),
    )
    running_window = Window.partitionBy("doc", "kind").orderBy("number")
    end_offsets = {
        "end": F.sum("advance").over(running_window),
        "end_byte": F.sum("byte_advance").over(running_window),
    }
    valid_matches = (
        match_lengths.distinct()
        .repartition("doc")
        .withColumns(end_offsets)
        .where("is_valid")
    )
    return valid_matches.selectExpr(
        "doc",
        "kind",
        "end - length AS start",
        "end",
        "end_byte",
        "value_bytes",
        "end - match_length AS match_start",
    )


def _find_scoped_candidates(texts: DataFrame) -> DataFrame:
    """Return candidate credential parts, each with its ``role`` and ``scope`` index."""
    is_boundary = F.col("role") == BOUNDARY
    scope = F.count_if(is_boundary).over(Window.partitionBy("doc").orderBy("start"))
    return (
        _find_matches(texts)
        .withColumn("role", _lookup_pattern_field("role"))
        .withColumn("scope", scope)
        .where(~is_boundary)
    )


def _link_credential_spans(candidates: DataFrame, max_gap: int) -> DataFrame:
    """Return ``doc, spans`` with all strong candidates and the weak candidates that have at least one link."""
    # Bucket the interval join into fixed-width cells so that each candidate is compared only with those nearby.
    cell_width = max(max_gap, 64)

    def explode_to_cells(margin: int) -> DataFrame:
        cells = F.sequence(
            F.floor((F.col("start") - margin) / cell_width),
            F.floor((F.col("end") + margin) / cell_width),
        )
        return candidates.withColumn("cell", F.explode(cells))

    neighbours = explode_to_cells(0).select(
        "doc", "scope", "cell", F.struct("role", "start", "end").alias("other")
    )
    is_near = F.expr(
        f"other.start <= end + {max_gap} AND start <= other.end + {max_gap}"
    )
    exactly_one_is_secret = (F.col("role") == SECRET) != (F.col("other.role") == SECRET)
    links = (
        explode_to_cells(max_gap)
        .join(neighbours, ["doc", "scope", "cell"])
        .where(is_near & exactly_one_is_secret)
    )
    join_keys = ["doc", "kind", "start"]
    linked_roles = links.groupBy(*join_keys).agg(
        F.sort_array(F.collect_set("other.role")).alias("linked_to")
    )

    findings = candidates.join(linked_roles, join_keys, "left").where(
        _lookup_pattern_field("is_strong") | F.col("linked_to").isNotNull()
    )
    span = F.struct(
        _lookup_pattern_field("name").alias("kind"),
        "role",
        "start",
        "end",
        (F.col("end_byte") - F.col("value_bytes")).alias("start_byte"),
        "end_byte",
        F.coalesce("linked_to", F.array()).alias("linked_to"),
        "match_start",
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "kind", span.alias("span")))
    )
    return findings.groupBy("doc").agg(sorted_spans["span"].alias("spans"))


def _to_valid_utf8(docs: DataFrame, text_column: str) -> Column:
    return F.make_valid_utf8(resolve_column(docs, text_column).cast("string"))


def find_secrets(
    docs: DataFrame,
    max_gap: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
    output: str = "spans",
) -> DataFrame:
    """Scan each row's full text and add or replace the array column ``output`` with its findings.

    A finding covers the value only, excluding the preceding key name. It has the ``kind`` and ``role`` of an entry in
    ``SECRET_PATTERNS``, a ``start`` and exclusive ``end`` in both code points and UTF-8 bytes, and ``linked_to``, the
    roles of its linked candidates. Linked candidates are in the same scope, at most ``max_gap`` characters away.
    Findings may overlap and are sorted by start, then kind. ``match_start`` is the code point offset of the full match,
    including the key name.

    Null and empty texts have no findings. Duplicate rows and rows with a null or non-unique id each get the findings
    for their own text. Empty input returns no rows.
    """
    # The id spreads duplicate texts across tasks to avoid skew, and the hash distinguishes texts that share an id.
    text = _to_valid_utf8(docs, text_column)
    doc_key = F.struct(
        resolve_column(docs, id_column).alias("id"), F.xxhash64(text).alias("hash")
    )
    candidates = stage(
        _find_scoped_candidates(docs.select(doc_key.alias("doc"), text.alias("text"))),
        "credential-parts",
    )
    findings = stage(_link_credential_spans(candidates, max_gap), "credentials")
    join_key = unique_column_name(docs, f"{output}_key")
    scanned = (
        docs.withColumn(join_key, doc_key)
        .drop(output)
        .join(findings.toDF(join_key, output), join_key, "left")
    )
    return scanned.withColumn(output, F.coalesce(output, F.array())).drop(join_key)


def _replace_values(text: Column, spans: Column, placeholder: str) -> Column:
    # With starts and ends sorted independently, the text to keep runs from each end to the next start, if that is later.
    # Slicing by bytes takes constant time per segment, whereas slicing by characters would scan from the beginning.
    keep_ranges = F.struct(
        text.cast("binary").alias("bytes"),
        F.array_prepend(F.sort_array(spans["end_byte"]), F.lit(0).cast("long")).alias(
            "starts"
        ),
        F.array_append(
            F.sort_array(spans["start_byte"]), F.octet_length(text).cast("long")
        ).alias("stops"),
    )

    def join_segments(ranges: Column) -> Column:
        def extract_segment(start: Column, stop: Column) -> Column:
            segment = F.substring(
                ranges["bytes"], (start + 1).cast("int"), (stop - start).cast("int")
            )
            return F.when(start <= stop, segment.cast("string"))

        return F.array_join(
            F.zip_with(ranges["starts"], ranges["stops"], extract_segment), placeholder
        )

    return F.transform(F.array(keep_ranges), join_segments)[0]


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    max_gap: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace every value reported by ``find_secrets`` with ``placeholder``. Overlapping values share one placeholder.

    All rows are kept. Texts without findings, including nulls, and all other columns are unchanged. Only texts with a
    candidate are joined to the findings, so the rest are never shuffled, at the cost of three scans of ``docs``.
    """
    spans_column = unique_column_name(docs, "spans")
    has_candidate = _may_contain_secret(_to_valid_utf8(docs, text_column))
    scanned = find_secrets(
        docs.where(has_candidate), max_gap, id_column, text_column, spans_column
    )
    redacted = _replace_values(
        _to_valid_utf8(scanned, text_column), F.col(spans_column), placeholder
    )
    text = F.when(F.size(spans_column) > 0, redacted).otherwise(
        resolve_column(scanned, text_column)
    )
    return (
        scanned.withColumn(text_column, text)
        .drop(spans_column)
        .union(docs.where(~has_candidate))
    )
