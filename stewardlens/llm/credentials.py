"""Detect and redact credentials, including multi-part credentials that are recognisable only from context.

Strong patterns are always reported. A username, endpoint or high-entropy string is harmless alone, so such a weak
candidate is reported only if a complementary part appears nearby in the same paragraph. Paragraphs never span
documents, so this interval join runs inside the scan without a shuffle.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stewardlens.llm.batches import map_texts
from stewardlens.llm.documents import select_texts, text_or_empty

# Maximum number of characters between two parts of the same credential.
MAX_PAIR_DISTANCE = 200
REDACTION = "[REDACTED]"

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
COMPLEMENTARY_PARTS = {
    IDENTIFIER: {SECRET},
    ENDPOINT: {SECRET},
    SECRET: {IDENTIFIER, ENDPOINT},
}


def _has_high_entropy(match: re.Match) -> bool:
    """Return whether the match mixes digits and both cases, with at least 3.5 bits of entropy per character."""
    value = match[0]
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    return entropy >= 3.5 and all(
        any(map(predicate, value))
        for predicate in (str.isdigit, str.islower, str.isupper)
    )


class DetectionRule(NamedTuple):
    """A rule for one kind of finding: the credential part it detects, its regex, and a predicate for each match."""

    kind: str
    part: str
    strong: bool
    pattern: str
    accepts: Callable[[re.Match], bool] = bool


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""

# Patterns use only syntax supported by both Python and RE2. Findings with the same start offset keep this order.
RULES = (
    DetectionRule(
        "assign",
        SECRET,
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[1]) >= 8,
    ),
    DetectionRule("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{12,}"),
    DetectionRule("hex", SECRET, True, r"[0-9a-f]{32,}"),
    DetectionRule(
        "login",
        IDENTIFIER,
        False,
        rf"(?i:user(?:_?name)?|login|(?:account|app|client|key|tenant|user)_?s?id){_ASSIGNMENT_PATTERN}[\w.@+-]{{2,}}",
    ),
    DetectionRule(
        "phrase",
        SECRET,
        False,
        rf"""(?i:pass(?:word|wd|phrase)?|pwd|secret|token|_key){_ASSIGNMENT_PATTERN}[^\s"',;\[]{{4,}}""",
    ),
    DetectionRule(
        "random", SECRET, False, r"[A-Za-z0-9+/_-]{24,}={0,2}", _has_high_entropy
    ),
    DetectionRule("userinfo", SECRET, False, r"//[^\s/:@]+:[^\s/@]+@"),
    DetectionRule(
        "endpoint",
        ENDPOINT,
        False,
        rf"""\b[a-z][a-z0-9+]{{1,15}}://[^\s"'<>]+|(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.:/-]{{3,}}""",
    ),
)
_PARAGRAPH_BREAK = re.compile(r"\n[ \t\r]*\n")
# Every finding requires a strong match or a secret, so texts that do not match this pattern can be skipped.
_PREFILTER_PATTERN = "|".join(
    rule.pattern for rule in RULES if rule.strong or rule.part == SECRET
)


class Finding(NamedTuple):
    """A span matched by a rule, as end-exclusive code point offsets."""

    start: int
    end: int
    rule: DetectionRule


def _candidates(text: str) -> list[Finding]:
    matches = (
        (match, rule)
        for rule in RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
    )
    findings = [
        Finding(*match.span(), rule) for match, rule in matches if rule.accepts(match)
    ]
    return sorted(findings, key=lambda finding: finding.start)


def _build_overlap_predicate(findings: list[Finding]) -> Callable[[int, int], bool]:
    """Build an interval join predicate that checks if a span overlaps any of `findings`, which must be sorted."""
    starts = [finding.start for finding in findings]
    max_ends = list(accumulate((finding.end for finding in findings), max, initial=0))
    return lambda start, end: max_ends[bisect_right(starts, end - 1)] > start


def find_secrets(text: str, max_distance: int = MAX_PAIR_DISTANCE) -> list[Finding]:
    """Return all strong findings, and weak findings with a complementary part nearby, sorted by start offset."""
    candidates = _candidates(text)
    # A generic match that overlaps a more specific one, such as the path of a URL, is not a separate credential part.
    for kind, takes_precedence in (
        ("phrase", lambda rule: rule.strong),
        ("random", lambda rule: rule.kind != "random"),
    ):
        overlaps = _build_overlap_predicate(
            [finding for finding in candidates if takes_precedence(finding.rule)]
        )
        candidates = [
            finding
            for finding in candidates
            if finding.rule.kind != kind or not overlaps(*finding[:2])
        ]
    overlaps_complement = {
        part: _build_overlap_predicate(
            [finding for finding in candidates if finding.rule.part in complements]
        )
        for part, complements in COMPLEMENTARY_PARTS.items()
    }
    boundaries = [
        0,
        *(match.end() for match in _PARAGRAPH_BREAK.finditer(text)),
        len(text),
    ]

    def has_nearby_complement(finding: Finding) -> bool:
        paragraph = bisect_right(boundaries, finding.start)
        search_span = max(
            boundaries[paragraph - 1], finding.start - max_distance - 1
        ), min(boundaries[paragraph], finding.end + max_distance + 1)
        return overlaps_complement[finding.rule.part](*search_span)

    return [
        finding
        for finding in candidates
        if finding.rule.strong or has_nearby_complement(finding)
    ]


def _iter_candidate_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        yield idx, texts[idx].as_py()


def scan_secrets(docs: DataFrame, max_distance: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Scan each row for credentials, returning `doc_id` and a `findings` array of (`kind`, `start`, `end`, `strong`).

    Null and empty texts have no findings. Duplicate rows and rows with a null id are scanned like any other. Other
    columns are ignored, texts are never truncated, and empty input gives empty output.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        for idx, text in _iter_candidate_texts(texts):
            findings[idx] = [
                (rule.kind, start, end, rule.strong)
                for start, end, rule in find_secrets(text, max_distance)
            ]
        fields = {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "strong": pa.bool_(),
        }
        return pa.array(findings, pa.list_(pa.struct(fields)))

    findings = map_texts(
        text_or_empty(),
        scan_batch,
        "array<struct<kind: string, start: long, end: long, strong: boolean>>",
    )
    return select_texts(docs).select("doc_id", findings.alias("findings"))


def redact(text: str, max_distance: int = MAX_PAIR_DISTANCE) -> str:
    """Replace each finding in `text` with `REDACTION`, merging findings that overlap."""
    fragments, cursor = [], 0
    for start, end, _ in find_secrets(text, max_distance):
        if start >= cursor:
            fragments.append(text[cursor:start])
        cursor = max(cursor, end)
    return REDACTION.join([*fragments, text[cursor:]])


def redact_secrets(docs: DataFrame, max_distance: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Redact the findings of `scan_secrets` from `text`, and update the `n_chars` column if present.

    Rows without findings, including null texts, are returned unchanged, as are all other columns.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        updates = {
            idx: redacted
            for idx, text in _iter_candidate_texts(texts)
            if (redacted := redact(text, max_distance)) != text
        }
        return pa.array(map(updates.get, range(len(texts))), pa.string())

    df = docs.select(
        F.struct("*").alias("row"),
        map_texts(text_or_empty(), redact_batch, "string").alias("redacted"),
    )
    columns = {name: df.row[name] for name in docs.columns}
    for name, updated in {"text": df.redacted, "n_chars": F.length("redacted")}.items():
        if name in columns:
            columns[name] = F.coalesce(
                updated.cast(docs.schema[name].dataType), columns[name]
            )
    return df.select([column.alias(name) for name, column in columns.items()])
