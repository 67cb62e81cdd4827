"""Parse the conditions of a report task: its date and age filters and its target page flow."""

from __future__ import annotations

import json
import re
from typing import Any, NamedTuple

INTEGER = "-?[0-9]+"
AGE_BOUND_LIMIT = 2**40

_QUOTED_STRING = re.compile(
    r""""(?:[^"\\]++|\\.)*+"?|'((?:[^'\\]++|\\.)*+)('?)""", re.DOTALL
)
_ESCAPE_OR_QUOTE = re.compile(r'\\.|"', re.DOTALL)


class ConditionsError(ValueError):
    """The conditions are not a JSON object, or one of its bounds has the wrong type."""


class Conditions(NamedTuple):
    """Optional exclusive bounds on action date and user age, and the target page flow."""

    start_date: str | None = None
    end_date: str | None = None
    start_age: int | None = None
    end_age: int | None = None
    page_flow: tuple[str, ...] = ()


def parse_conditions(text: str | None) -> Conditions:
    """Parse a JSON object with the keys `startDate`, `endDate`, `startAge`, `endAge` and `targetPageFlow`.

    Single quotes are accepted and ages may be quoted. Missing, null or empty bounds are ignored.
    """
    try:
        document = json.loads(
            _QUOTED_STRING.sub(_to_double_quoted, text or ""), parse_constant=int
        )
    except ValueError:
        document = None
    if not isinstance(document, dict):
        raise ConditionsError("the conditions are not a JSON object")
    page_flow = document.get("targetPageFlow")
    return Conditions(
        start_date=_parse_date_bound(document, "startDate"),
        end_date=_parse_date_bound(document, "endDate"),
        start_age=_parse_age_bound(document, "startAge"),
        end_age=_parse_age_bound(document, "endAge"),
        page_flow=(
            tuple(page_flow.split(","))
            if page_flow and isinstance(page_flow, str)
            else ()
        ),
    )


def _to_double_quoted(match: re.Match) -> str:
    content, closing_quote = match.groups()
    if not closing_quote:
        return match[0]
    return (
        '"'
        + _ESCAPE_OR_QUOTE.sub(
            lambda m: {'"': '\\"', "\\'": "'"}.get(m[0], m[0]), content
        )
        + '"'
    )


def _parse_date_bound(document: dict[str, Any], key: str) -> str | None:
    value = document.get(key)
    if not isinstance(value, str | None):
        raise ConditionsError(f"{key} is not a string")
    return value or None


def _parse_age_bound(document: dict[str, Any], key: str) -> int | None:
    value = document.get(key)
    if value is None or value == "":
        return None
    if not re.fullmatch(INTEGER, str(value)):
        raise ConditionsError(f"{key} is not an integer")
    return int(max(-AGE_BOUND_LIMIT, min(float(str(value)), AGE_BOUND_LIMIT)))
