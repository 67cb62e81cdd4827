"""Personal data (PII) detection and masking, using regexes and a conditional random field (CRF) over word shapes.

The regexes detect values that have a fixed format and can be validated. The CRF tagger covers the rest: names, street
addresses, ID numbers, national phone numbers and spelled-out email addresses.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, length, split, xxhash64

from shoptrail.llm.crf import LinearChainCRF, fit_crf
from shoptrail.llm.samples import bounded_sample
from shoptrail.llm.tasks import annotate
from shoptrail.llm.word_shapes import N_FEATURES, shape_features, tokenize
from shoptrail.reuse import materialize

Span = tuple[str, int, int]
Example = tuple[str, Sequence[Span]]

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "name", "address", "id_number"]

_SPANS_SCHEMA = "personal_data array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
_PREFILTER_PATTERN = "[0-9@]"


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdecimal()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and octet.isdecimal() and int(octet) <= 255 for octet in octets
    )


def _is_card(text: str, min_digits: int = 14) -> bool:
    digits = _extract_digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return min_digits <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(text: str, min_digits: int = 10) -> bool:
    return min_digits <= len(_extract_digits(text)) <= 15


# To match in linear time on long runs, the email pattern also consumes runs that are not part of an address, and the
# IP pattern never starts inside a number.
_PATTERNS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}

# Word shapes cannot distinguish a card from a serial number, so predicted spans of these kinds are also validated.
_TAG_VALIDATORS: dict[str, Callable[[str], object]] = {
    "email": re.compile(
        r"(?>.+?(?:@|\bat\b)).+(?:\.|\bdot\b).+", re.IGNORECASE
    ).fullmatch,
    "ip": _is_ip,
    "card": partial(_is_card, min_digits=13),
    "phone": partial(_is_phone, min_digits=7),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return each regex's leftmost matches that pass validation (IP octet range, Luhn checksum, digit count)."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def sample_weakly_labelled_lines(
    docs: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 900,
    max_line_length: int = 400,
) -> list[Example]:
    """Sample corpus lines and label them with the regexes, so the tagger learns what ordinary text looks like.

    At most `max_lines` lines of up to `max_line_length` characters are sampled by hash from `max_documents` ids. The
    sample is stratified: a third of it is reserved for lines containing an `@` or a digit.
    """
    sampled_ids = bounded_sample(docs.select("doc_id"), "doc_id", max_documents)
    lines = docs.join(broadcast(sampled_ids), "doc_id", "left_semi").select(
        explode(split("text", "\n")).alias("line")
    )
    short_lines = materialize(
        lines.filter(length("line").between(1, max_line_length)).distinct(), "lines"
    )
    matches_prefilter = col("line").rlike(_PREFILTER_PATTERN)
    strata = (matches_prefilter, max_lines // 3), (
        ~matches_prefilter,
        max_lines - max_lines // 3,
    )
    sampled_lines = [
        line
        for stratum, n in strata
        for (line,) in short_lines.filter(stratum).orderBy(xxhash64("line")).take(n)
    ]
    return [(line, find_pattern_spans(line)) for line in sorted(sampled_lines)]


def fit_tagger(examples: Sequence[Example]) -> LinearChainCRF:
    """Train a CRF on a small set of labelled texts. BIO labels: O is 0, and kind `k` has B `2k + 1` and I `2k + 2`."""
    tokens = tokenize(pa.array([text for text, _ in examples], pa.string()))
    starts = tokens.code_points(tokens.starts)
    ends = tokens.code_points(tokens.ends)
    labels = np.zeros(len(starts), np.int64)
    for text_offset, (_, spans) in zip(
        tokens.code_points(tokens.text_bounds), examples
    ):
        for kind, start, end in spans:
            first_token = np.searchsorted(ends, text_offset + start, side="right")
            span_labels = labels[
                first_token : np.searchsorted(starts, text_offset + end)
            ]
            if not span_labels.any():
                span_labels[:] = 2 * KINDS.index(kind) + 2
                span_labels[:1] -= 1
    line_start_labels = labels[tokens.line_bounds[:-1]]
    labels[tokens.line_bounds[:-1]] -= _is_inside(line_start_labels)
    prev_label, next_label = np.indices((2 * len(KINDS) + 1,) * 2)
    allowed_transitions = (
        ~_is_inside(next_label)
        | (prev_label == next_label)
        | (prev_label == next_label - 1)
    )
    return fit_crf(
        shape_features(tokens),
        tokens.line_bounds,
        labels,
        allowed_transitions,
        N_FEATURES,
    )


def predict_spans(tagger: LinearChainCRF, texts: pa.Array) -> dict[int, list[Span]]:
    """Return the spans predicted by the tagger, keyed by index into `texts`."""
    tokens = tokenize(texts)
    labels = tagger.decode(shape_features(tokens), tokens.line_bounds)
    first_tokens = np.flatnonzero(labels % 2)
    last_tokens = np.flatnonzero(
        (labels > 0) & ~np.append(_is_inside(labels[1:]), False)
    )
    text_indices = (
        np.searchsorted(tokens.text_bounds, tokens.starts[first_tokens], side="right")
        - 1
    )
    offsets = tokens.code_points(
        np.stack(
            [
                tokens.text_bounds[text_indices],
                tokens.starts[first_tokens],
                tokens.ends[last_tokens],
            ]
        )
    )
    spans_by_text = defaultdict(list)
    for text_idx, label, text_offset, start, end in zip(
        text_indices.tolist(), labels[first_tokens], *offsets.tolist()
    ):
        spans_by_text[text_idx].append(
            (KINDS[label // 2], start - text_offset, end - text_offset)
        )
    return spans_by_text


def find_personal_data(docs: DataFrame, tagger: LinearChainCRF) -> DataFrame:
    """Add a `personal_data` column with the PII spans in each full `text`, sorted by start and then `KINDS` order.

    Each span has a `kind`, a `start` and exclusive `end` in code points, and a `by_pattern` flag for regex matches.
    Regex spans are always kept and may overlap across kinds. A tagger span is added unless it overlaps a regex span or
    fails validation for its kind, such as a card number with an invalid Luhn checksum.

    Null and empty texts have no spans. Duplicate rows are each annotated, and an existing `personal_data` column is
    replaced. No shuffle is required.
    """
    tagger_broadcast = docs.sparkSession.sparkContext.broadcast(tagger)

    def detect_spans(batch: pa.RecordBatch) -> list:
        spans_by_text = _find_all_spans(tagger_broadcast.value, batch["text"])
        return [[spans_by_text.get(text_idx, []) for text_idx in range(len(batch))]]

    return annotate(docs, detect_spans, _SPANS_SCHEMA)


def mask_personal_data(docs: DataFrame, tagger: LinearChainCRF) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder for its kind, e.g. `[EMAIL]`.

    Overlapping spans share the first span's placeholder. All rows, other columns and null texts are preserved.
    """
    tagger_broadcast = docs.sparkSession.sparkContext.broadcast(tagger)

    def mask_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"]
        spans_by_text = _find_all_spans(tagger_broadcast.value, batch["text"])
        masked = [
            _mask_spans(_text_at(texts, text_idx), spans_by_text[text_idx])
            for text_idx in sorted(spans_by_text)
        ]
        return [
            pc.replace_with_mask(
                texts,
                np.isin(np.arange(len(batch)), list(spans_by_text)),
                pa.array(masked, texts.type),
            )
        ]

    return annotate(docs, mask_batch, "text string")


def _find_all_spans(
    tagger: LinearChainCRF, texts: pa.Array
) -> dict[int, list[tuple[str, int, int, bool]]]:
    predicted_spans = predict_spans(tagger, texts)
    candidate_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist()
    spans_by_text = {}
    for text_idx in {*candidate_indices, *predicted_spans}:
        text = _text_at(texts, text_idx)
        regex_spans = sorted(find_pattern_spans(text), key=lambda span: span[1])
        starts, max_ends = [start for _, start, _ in regex_spans], list(
            accumulate((end for *_, end in regex_spans), max, initial=0)
        )
        non_overlapping = [
            span
            for span in predicted_spans.get(text_idx, [])
            if max_ends[bisect_left(starts, span[2])] <= span[1]
        ]
        spans = [(*span, True) for span in regex_spans] + [
            (*span, False) for span in non_overlapping if _is_plausible(text, *span)
        ]
        if spans:
            spans_by_text[text_idx] = sorted(
                spans, key=lambda span: (span[1], KINDS.index(span[0]))
            )
    return spans_by_text


def _is_plausible(text: str, kind: str, start: int, end: int) -> bool:
    return kind not in _TAG_VALIDATORS or bool(_TAG_VALIDATORS[kind](text[start:end]))


def _mask_spans(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _text_at(texts: pa.Array, text_idx: int) -> str:
    return texts[text_idx].as_buffer().to_pybytes().decode(errors="replace")


def _is_inside(labels: np.ndarray) -> np.ndarray:
    return (labels > 0) & (labels % 2 == 0)
