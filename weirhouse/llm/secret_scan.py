"""Detect credentials in text using regex patterns and compression-based scoring.

Identifiers consist of words that appear nearby or in other code, so they compress well once the
compressor has seen those words. Randomly generated keys do not. Each long string near a sensitive
keyword is therefore appended to its context and compressed with Zstandard, using a dictionary of
identifiers. Its *novelty* score is the number of additional compressed bytes per character.

The keyword may appear on either side, and a detected secret also acts as a keyword for nearby
candidates. All lines of a wrapped key are evaluated together, with no limit on the line count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    desc,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

from weirhouse.llm.columns import with_struct_fields
from weirhouse.llm.tasks import arrow_column, struct_array

# Patterns treated as secrets regardless of novelty: (kind, regex, minimum capture group length).
KNOWN_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]{16,})", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
NOVEL_KIND = "novel"
REDACTION = "[REDACTED]"

# Words commonly used in identifiers in configuration and authentication code.
COMMON_IDENTIFIERS = """
    abstract access account address admin application argument attribute authentication
    authorization base buffer builder cache callback certificate change client config
    configuration connection content context controller create credentials current custom data
    database decode default delete development directory element enabled encode encryption
    endpoint environment error example exception expiration factory field file filter format
    function generate getenv handler header here http identifier index input instance interface
    internal invalid length list local location login manager maximum message method minimum model
    name number object options output parameter password path placeholder private process
    production property provider public reader refresh registry replace repository request
    required resource response result secret security server service session settings signature
    source storage store string system target test timeout token type update user validate value
    variable version your
""".split()

_SENSITIVE_KEYWORD_RE = re.compile(
    r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|credential|bearer|authori[sz]ation|signature"
    r"|cookie|(?:key|auth|salt)(?:[^a-z]|$)|://[^\s/:@]+:)",
    re.ASCII,
)
_COMPILED_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII), min_length)
    for kind, pattern, min_length in KNOWN_SECRET_PATTERNS
]
_PREFILTER_PATTERN = "|".join(
    [
        _SENSITIVE_KEYWORD_RE.pattern,
        *(pattern for _, pattern, _ in KNOWN_SECRET_PATTERNS),
    ]
)
_CANDIDATE_RE = re.compile(r"[\w+/~-]+(?:\.[\w+/~-]+)*={0,2}", re.ASCII)
# A letter next to a digit, an uppercase letter mid-word, or five consecutive consonants.
_NON_PROSE_RE = re.compile(
    r"[A-Za-z]\d|\d[A-Za-z]|[a-z][A-Z]|(?i:[^\W\d_aeiouy]{5})", re.ASCII
)
# A literal or escaped line break, including any surrounding quotes and indentation.
_LINE_BREAK_PATTERN = (
    r"""(?:(?:\\r)?(?:\\n)?["']?[ \t]*+[+\\]?\r?\n[ \t]*+["']?|(?:\\r)?\\n)"""
)
_CONTINUATION_LINE_RE = re.compile(
    rf"""{_LINE_BREAK_PATTERN}(?!-----)([\w+/-]++={{0,2}}|==?)(?=["'\\]|[ \t\r]*+(?:\n|\Z))""",
    re.ASCII,
)
_END_MARKER_RE = re.compile(f"{_LINE_BREAK_PATTERN}-----END")
_MIN_CANDIDATE_LENGTH = 16
_PROXIMITY_CHARS = 48
_CONTEXT_CHARS = 512
# Score long strings in chunks; otherwise a hex key compresses well just from its small alphabet.
_NOVELTY_CHUNK_SIZE = 256
_SPAN_TYPE = pa.struct(
    {
        "kind": "string",
        "start": "int64",
        "end": "int64",
        "novelty": "float64",
        "lead": "int64",
    }
)


class Span(NamedTuple):
    """A secret at code point offsets ``[start, end)``. ``novelty`` is set only for novel spans.

    The full match begins ``lead`` code points before ``start``, e.g. at an assignment's keyword.
    """

    kind: str
    start: int
    end: int
    novelty: float | None = None
    lead: int = 0


def find_common_identifiers(
    docs: DataFrame, text_column: str = "text", limit: int = 2048
) -> list[str]:
    """Return the top ``limit`` snake_case/camelCase names by document frequency, rarest first."""
    pattern = r"\b[a-z]{2,20}+(?:[_A-Z][a-z]{2,20}+){1,6}+\b"
    identifier_col = explode(
        array_distinct(regexp_extract_all(text_column, lit(pattern), 0))
    )
    counts_df = (
        docs.select(identifier_col.alias("name"))
        .groupBy("name")
        .count()
        .filter("count > 1")
    )
    return [
        row.name
        for row in reversed(counts_df.orderBy(desc("count"), "name").take(limit))
    ]


def redact_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    text_column: str = "text",
    min_novelty: float = 0.6,
) -> DataFrame:
    """Redact secrets in the text column and add a ``secrets`` column with their spans.

    Spans are ordered by start offset and then by kind, with novel spans last. Known-pattern spans
    may overlap; a novel span is added unless they fully cover it. ``identifiers``, such as the
    output of ``find_common_identifiers``, extend the built-in compression dictionary.

    Null and empty texts are returned unchanged, with no secrets. Long texts are scanned in full.
    Rows are processed independently, so duplicates get the same result and no shuffle is needed.
    """
    case_variants = [
        case(word)
        for case in (str.upper, str.title, str)
        for word in COMMON_IDENTIFIERS
    ]
    scan = partial(
        _scan_texts, " ".join([*identifiers, *case_variants]).encode(), min_novelty
    )
    spans_type = "array<struct<kind string, start bigint, end bigint, novelty double, lead bigint>>"
    schema = f"`{text_column}` string, secrets {spans_type}"
    return with_struct_fields(
        docs, arrow_column(scan, schema, make_valid_utf8(text_column))
    )


def _scan_texts(dictionary: bytes, min_novelty: float, texts: pa.Array) -> pa.Array:
    needs_scan = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
    spans, redacted = [[]] * len(texts), []
    for row_index, text in zip(
        np.flatnonzero(needs_scan), texts.filter(needs_scan).to_pylist()
    ):
        known_spans = list(_find_known_spans(text))
        novel_spans = list(
            _find_novel_spans(text, known_spans, dictionary, min_novelty)
        )
        spans[row_index] = sorted(
            known_spans + novel_spans, key=lambda span: span.start
        )
        redacted.append(_redact_spans(text, spans[row_index]))
    return struct_array(
        text=pc.replace_with_mask(texts, needs_scan, pa.array(redacted, texts.type)),
        secrets=pa.array(spans, pa.list_(_SPAN_TYPE)),
    )


def _find_known_spans(text: str) -> Iterator[Span]:
    for kind, pattern, min_length in _COMPILED_PATTERNS:
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                yield Span(kind, *match.span(1), lead=match.start(1) - match.start())


def _find_novel_spans(
    text: str, known_spans: list[Span], dictionary: bytes, min_novelty: float
) -> Iterator[Span]:
    """Yield a span per uncovered line of each candidate with sensitive context and a novel line."""
    secret_mask = np.zeros(len(text), bool)
    for span in known_spans:
        secret_mask[span.start : span.end] = True
    pending = dict(enumerate(_find_candidates(text)))
    # Scan forwards and then backwards so detections propagate to neighbours in both directions.
    for index in [*pending, *reversed(pending)]:
        lines = pending.get(index)
        if lines is None or not _has_sensitive_context(
            text, secret_mask, lines[0].start, lines[-1].stop
        ):
            continue
        del pending[index]
        uncovered_lines = [line for line in lines if not secret_mask[line].all()]
        high_scores = (
            score
            for score in _score_line_novelty(text, lines, dictionary)
            if score >= min_novelty
        )
        if uncovered_lines and (novelty := next(high_scores, None)) is not None:
            for line in uncovered_lines:
                secret_mask[line] = True
                yield Span(NOVEL_KIND, line.start, line.stop, novelty)


def _find_candidates(text: str) -> Iterator[list[slice]]:
    """Yield the line slices of each long string that is neither prose nor code."""
    prev_end = 0
    for match in _CANDIDATE_RE.finditer(text):
        (start, end), candidate = match.span(), match[0]
        if (
            len(candidate) >= _MIN_CANDIDATE_LENGTH
            and start >= prev_end
            and _NON_PROSE_RE.search(candidate)
            and not _is_code(candidate, text[end : end + 1])
        ):
            lines = _find_wrapped_lines(text, start, end)
            prev_end = lines[-1].stop
            yield lines


def _find_wrapped_lines(text: str, start: int, end: int) -> list[slice]:
    """Return slices for a candidate, its equal-width continuations and any shorter final line."""
    # After an escaped newline, the match includes the "n", so exclude it from the width.
    lines = [slice(start, end)]
    width = end - start - text.startswith("\\n", start - 1)
    while (continuation := _CONTINUATION_LINE_RE.match(text, lines[-1].stop)) and len(
        continuation[1]
    ) == width:
        lines.append(slice(*continuation.span(1)))
    if continuation and len(tail := continuation[1]) < width:
        if len(lines) > 1:
            include_tail = _NON_PROSE_RE.search(tail) or not tail.isalpha()
        else:
            # One line is no evidence of wrapping, so a long enough tail is scored separately.
            include_tail = (
                _NON_PROSE_RE.search(tail) and len(tail) < _MIN_CANDIDATE_LENGTH
            )
        if include_tail or _END_MARKER_RE.match(text, continuation.end()):
            lines.append(slice(*continuation.span(1)))
    return lines


def _has_sensitive_context(
    text: str, secret_mask: np.ndarray, start: int, end: int
) -> bool:
    """Check for a secret or sensitive keyword within ``_PROXIMITY_CHARS`` on either side."""
    window_start = max(0, start - _PROXIMITY_CHARS)
    window_end = end + _PROXIMITY_CHARS
    keyword = _SENSITIVE_KEYWORD_RE.search(
        text, window_start, start
    ) or _SENSITIVE_KEYWORD_RE.search(text, end, window_end)
    return bool(
        keyword
        or secret_mask[window_start:start].any()
        or secret_mask[end:window_end].any()
    )


def _score_line_novelty(
    text: str, lines: list[slice], dictionary: bytes
) -> Iterator[float]:
    """Yield each line's novelty score, using the text around the whole candidate as context."""
    start, end = lines[0].start, lines[-1].stop
    context = (
        text[max(0, start - _CONTEXT_CHARS) : start] + text[end : end + _CONTEXT_CHARS]
    )
    for line in lines:
        # Remove copies of the line from the context so a repeated key does not lower its own score.
        prefix = context.replace(text[line], "").encode()
        yield _compute_novelty(text[line].encode(), prefix, dictionary)


def _compute_novelty(candidate: bytes, prefix: bytes, dictionary: bytes) -> float:
    compress = _get_compressor(dictionary).compress
    starts = range(0, len(candidate), _NOVELTY_CHUNK_SIZE)
    baseline_size = len(compress(prefix))
    chunks = (candidate[start : start + _NOVELTY_CHUNK_SIZE] for start in starts)
    return sum(len(compress(prefix + chunk)) - baseline_size for chunk in chunks) / len(
        candidate
    )


def _is_code(candidate: str, next_char: str) -> bool:
    """Return whether the candidate is a call, a subscript or a dotted path of short names."""
    return (
        next_char in ("(", "[")
        or max(map(len, candidate.split("."))) < _MIN_CANDIDATE_LENGTH
    )


@lru_cache(maxsize=1)
def _get_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Return a cached compressor. A high level is needed to find matches as short as a word."""
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=19, dict_data=zstd_dict, write_content_size=False
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, prev_end = [], 0
    for span in spans:
        if span.start >= prev_end:
            parts += [text[prev_end : span.start], REDACTION]
        prev_end = max(prev_end, span.end)
    return "".join(parts) + text[prev_end:]
