"""Parse JSON whose strings and keys may be single-quoted, using only built-in Spark functions.

Spark's JSON functions accept trailing text, reformat numbers, reorder keys (as variants) and limit nesting depth. So a
regular expression tokenizes the input into *items*, each a scalar or a bracket with its preceding comma and key, and a
fold over the items tracks the nesting. Spark's JSON functions are only applied to individual string literals.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    create_map,
    explode,
    format_string,
    from_json,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    substr,
    substring,
    to_json,
    transform,
    when,
)

OPENING, CLOSING = ["{", "["], ["}", "]"]

PathStep = Callable[[Column, Column], Column]
"""Builds one path segment from a normalized key (null inside an array) and a member index."""

_WHITESPACE = r"[ \t\r\n]*+"
_DOUBLE_QUOTED = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SINGLE_QUOTED = r"""'(?:[^'\\\x00-\x1f]++|\\['"\\/bfnrt]|\\u\p{XDigit}{4})*+'"""
_STRING = f"{_DOUBLE_QUOTED}|{_SINGLE_QUOTED}"
_VALUE = rf"{_STRING}|[\[\]{{}}]|true|false|null|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# If no item matches, the remaining input is consumed as a single item with an empty value.
_ITEM = rf"(?s)(,?){_WHITESPACE}(?:({_STRING}){_WHITESPACE}:{_WHITESPACE})?({_VALUE}){_WHITESPACE}|.+"
_ESCAPE_OR_TEXT = r"(?i)\\ud[89ab]..\\ud[c-f]..|\\u....|\\.|[^\\]+"
_LONE_SURROGATE = r"(?i)^\\ud[89a-f]..$"

# Appending to an array copies it, so long documents are folded in chunks of this many items.
_FOLD_CHUNK_SIZE = 256
_ROOT_PATH = "$"
# Fixed-width stack entry: a container's closing bracket, path length and current member count.
_STACK_ENTRY_FORMAT = "%s%10d%10d"
_STACK_ENTRY_LENGTH = 21


def parse_json_items(
    df: DataFrame, column: str, path_step: PathStep | None = None
) -> DataFrame:
    """Replace the string `column` with its parsed `items`, or null unless it is exactly one JSON object or array.

    Each item has a `comma` (or an empty string), a `key` (or null) and a `value`, all normalized: double quotes, only
    the escapes that JSON requires, and numbers as written. Its `depth` is the number of open brackets before it, and
    a scalar's `path` is built with `path_step`.
    """
    commas, keys, values = (
        regexp_extract_all(column, lit(_ITEM), group) for group in (1, 2, 3)
    )
    normalized_keys = transform(
        keys, lambda key: when(key != "", _normalize_value(key))
    )
    normalized_values = transform(values, _normalize_value)
    items = arrays_zip(
        commas.alias("comma"),
        normalized_keys.alias("key"),
        normalized_values.alias("value"),
    )
    resolved_items = _let(
        items,
        lambda tokens: _resolve_item_paths(
            tokens, path_step or (lambda key, index: lit(""))
        ),
    )
    # Filters are not pushed down through a generator, so a downstream filter does not re-parse the JSON.
    return df.withColumn("items", explode(array(resolved_items))).drop(column)


def scalar_text(value: Column) -> Column:
    """Convert a normalized string, number or boolean to plain text. Returns null for a JSON null or a bracket."""
    return (
        when(value.contains("\\"), _decode_string(value))
        .when(value.startswith('"'), _strip_delimiters(value))
        .when(~value.isin("null", *OPENING, *CLOSING), value)
    )


def type_name(value: Column) -> Column:
    """Return the JSON type of a normalized value: `object`, `array`, `string`, `number`, `boolean` or `null`."""
    type_by_first_char = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    type_map = create_map(
        *(lit(text) for pair in type_by_first_char.items() for text in pair)
    )
    return coalesce(type_map[substring(value, 1, 1)], lit("number"))


def render_json(items: Column) -> Column:
    """Serialize consecutive `items` as standard JSON. Commas are regenerated, so callers can filter out members."""

    def join_items(tokens: Column) -> Column:
        def render_item(item: Column, index: Column) -> Column:
            needs_comma = ~get(tokens, index - 1)["value"].isin(OPENING) & ~item[
                "value"
            ].isin(CLOSING)
            return concat_ws(
                "", when(needs_comma, ","), concat(item["key"], lit(":")), item["value"]
            )

        return array_join(transform(tokens, render_item), "")

    return _let(items, join_items)


class _ParserState(NamedTuple):
    """Accumulator for the fold over items.

    `closing`, `path` and `members` are the current container's closing bracket, path and member count. The fold copies
    its state at every step, so the `outer` stack is a compact string of `_STACK_ENTRY_FORMAT` entries, innermost first.
    """

    closing: Column
    path: Column
    members: Column
    outer: Column
    valid: Column
    places: Column

    @classmethod
    def of(cls, struct: Column) -> _ParserState:
        return cls(*(struct[name] for name in cls._fields))

    def changed(self, **fields: Column) -> Column:
        return F.struct(
            *(
                value.alias(name)
                for name, value in self._replace(**fields)._asdict().items()
            )
        )


def _resolve_item_paths(items: Column, path_step: PathStep) -> Column:
    def fold_chunk(acc: Column, offset: Column) -> Column:
        return aggregate(
            F.slice(items, offset + 1, _FOLD_CHUNK_SIZE),
            _ParserState.of(acc).changed(places=empty_locations),
            lambda state, item: _advance_parser(
                _ParserState.of(state), item, path_step
            ),
            lambda state: _ParserState.of(state).changed(
                places=concat(acc["places"], state["places"])
            ),
        )

    def finalize(state: Column) -> Column:
        columns = [items[name].alias(name) for name in ("comma", "key", "value")]
        columns += [state["places"][name].alias(name) for name in ("depth", "path")]
        return when(
            state["valid"] & (state["closing"] == _ROOT_PATH) & (state["members"] == 1),
            arrays_zip(*columns),
        )

    empty_locations = array().cast("array<struct<depth: int, path: string>>")
    initial_state = _ParserState(
        lit(_ROOT_PATH), lit(""), lit(0), lit(""), lit(True), empty_locations
    ).changed()
    return aggregate(
        sequence(lit(0), array_size(items), lit(_FOLD_CHUNK_SIZE)),
        initial_state,
        fold_chunk,
        finalize,
    )


def _advance_parser(state: _ParserState, item: Column, path_step: PathStep) -> Column:
    value = item["value"]
    has_comma = item["comma"] == ","
    has_key = item["key"].isNotNull()
    is_valid_member = (has_comma == (state.members > 0)) & (
        has_key == (state.closing == "}")
    )
    path = concat(state.path, path_step(item["key"], state.members))
    member_count = state.members + 1

    def append_location(item_path: Column) -> Column:
        depth = (octet_length(state.outer) / _STACK_ENTRY_LENGTH).cast("int")
        return concat(
            state.places, array(F.struct(depth.alias("depth"), item_path.alias("path")))
        )

    null_path = lit(None).cast("string")
    pushed_state = state.changed(
        closing=when(value == "{", "}").otherwise("]"),
        path=when(state.closing == _ROOT_PATH, "").otherwise(path),
        members=lit(0),
        outer=concat(
            format_string(
                _STACK_ENTRY_FORMAT, state.closing, length(state.path), member_count
            ),
            state.outer,
        ),
        places=append_location(null_path),
    )
    popped_state = state.changed(
        closing=substring(state.outer, 1, 1),
        path=substring(state.path, 1, substring(state.outer, 2, 10).cast("int")),
        members=substring(state.outer, 12, 10).cast("int"),
        outer=substr(state.outer.cast("binary"), lit(_STACK_ENTRY_LENGTH + 1)).cast(
            "string"
        ),
        places=append_location(null_path),
    )
    is_scalar = ~value.isin("", *OPENING, *CLOSING) & (state.closing != _ROOT_PATH)
    return (
        when(
            is_scalar & is_valid_member,
            state.changed(members=member_count, places=append_location(path)),
        )
        .when(value.isin(OPENING) & is_valid_member, pushed_state)
        .when((value == state.closing) & ~has_comma & ~has_key, popped_state)
        .otherwise(state.changed(valid=lit(False)))
    )


def _normalize_value(value: Column) -> Column:
    """Normalize quotes and escapes. Only strings containing an escape or a double quote need to be re-encoded."""
    segments = regexp_extract_all(value, lit(_ESCAPE_OR_TEXT), 0)
    # Replace lone surrogates, which UTF-8 cannot encode.
    sanitized = transform(
        segments,
        lambda segment: regexp_replace(
            segment, _LONE_SURROGATE, "\N{REPLACEMENT CHARACTER}"
        ),
    )
    encoded = _strip_delimiters(
        to_json(array(_decode_string(array_join(sanitized, ""))))
    )
    encoded_segments = regexp_extract_all(encoded, lit(_ESCAPE_OR_TEXT), 0)
    normalized = transform(
        encoded_segments,
        lambda segment: when(segment.startswith("\\u"), lower(segment)).otherwise(
            segment
        ),
    )
    return (
        when(
            value.contains("\\") | (value.startswith("'") & value.contains('"')),
            array_join(normalized, ""),
        )
        .when(value.startswith("'"), replace(value, lit("'"), lit('"')))
        .otherwise(value)
    )


def _decode_string(literal: Column) -> Column:
    return from_json(
        concat(lit("["), literal, lit("]")), "array<string>", {"mode": "FAILFAST"}
    )[0]


def _strip_delimiters(text: Column) -> Column:
    return substring(text, 2, length(text) - 2)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return transform(array(value), body)[0]
