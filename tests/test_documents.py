"""Tests for lenient JSON parsing: handwritten cases, round trips and a reference parser for service requests."""

from __future__ import annotations

import ast
import json
from collections import Counter
from contextlib import suppress
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.operators import documents
from shoptrail.plans import documents as jobs
from tests.comparison import assert_rows_equal, query_duckdb
from tests.rows import make_df

# Synthetic test documents, some deliberately malformed.
LENIENT_JSON = r"""{'id': 1.10, 'a': {'name': 'd\'or "x"', 'b': null}, 'a.b': "null",
             'none': [], 'name': [[1E3, {'name': true}]]}"""
INVALID_DOCUMENTS = [
    None,
    "",
    "7",
    '"text"',
    "null",
    "{} x",
    "{}{}",
    "[1,]",
    "[,1]",
    "[1 2]",
    "[],[]",
    "[]]",
    "][",
    "[}",
    "[[]",
    "{'a'}",
    "{'a':}",
    "['a':1]",
    "'a':{}",
    "{'a':'b",
    "{a:1}",
    "[NaN]",
    "[01]",
    "['\n']",
    r'["\'"]',
]

JSON_SCALARS = st.none() | st.booleans() | st.integers() | st.text() | st.text("'\"\\")
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
    max_leaves=12,
)


def make_documents_df(spark, *texts):
    return make_df(spark, "id bigint, body string", list(enumerate(texts)))


def normalize_texts(spark, texts):
    return [
        row.with_nulls
        for row in sorted(
            documents.json_normalize(
                make_documents_df(spark, *texts), "id", "body"
            ).collect()
        )
    ]


def collect_examples(strategy):
    """Collect Hypothesis examples so they can be processed in a single Spark job."""
    examples = []

    @settings(deadline=None, database=None, max_examples=200)
    @given(strategy)
    def record_example(example):
        examples.append(example)

    record_example()
    return examples


def test_standard_json_serialization_matches_stdlib(spark):
    examples = collect_examples(
        st.tuples(st.lists(JSON_VALUES, max_size=3), st.booleans())
    )
    serialized = [
        json.dumps(document, indent=1, ensure_ascii=ascii_only)
        for document, ascii_only in examples
    ]
    assert normalize_texts(spark, serialized) == [
        standard(document) for document, _ in examples
    ]


def test_single_quoted_strings_round_trip(spark):
    examples = collect_examples(st.lists(st.text("'\"\\a ,")))
    quoted = [
        ["'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'" for text in texts]
        for texts in examples
    ]
    assert normalize_texts(spark, [f"[{','.join(texts)}]" for texts in quoted]) == list(
        map(standard, examples)
    )


def test_invalid_documents_normalize_to_null(spark):
    assert normalize_texts(spark, INVALID_DOCUMENTS) == [None] * len(INVALID_DOCUMENTS)


def test_parsing_matches_stdlib_for_all_short_token_sequences(spark):
    def normalize_with_stdlib(text):
        with suppress(ValueError):
            return standard(json.loads(text)) if text[0] in "[{" else None

    texts = [
        "".join(tokens)
        for n in range(1, 6)
        for tokens in product([*"[]{}:,1", '"a"'], repeat=n)
    ]
    assert normalize_texts(spark, texts) == list(map(normalize_with_stdlib, texts))


def test_flatten_preserves_nulls_number_formatting_and_duplicate_paths(spark):
    assert_rows_equal(
        documents.json_flatten(
            make_documents_df(spark, LENIENT_JSON, *INVALID_DOCUMENTS), "id", "body"
        ).drop("id"),
        [
            ("id", "1.10"),
            ("a.name", 'd\'or "x"'),
            ("a.b", None),
            ("a.b", "null"),
            ("name[0][0]", "1E3"),
            ("name[0][1].name", "true"),
        ],
    )


def test_find_key_matches_exact_key_not_path_suffix(spark):
    matches_df = documents.json_find_key(
        make_documents_df(
            spark, LENIENT_JSON, '{"x.name": 1, "Name": 2, "name": null}'
        ),
        "id",
        "body",
        "name",
    )
    assert_rows_equal(
        matches_df,
        [(0, "a.name", 'd\'or "x"'), (0, "name[0][1].name", "true"), (1, "name", None)],
    )


def test_normalize_drops_only_null_members(spark):
    text = r"{'z': {'gone': null}, 'a': [null, '', -0.0], 'e': '\u00e9\/\u0001\t\ud83d\udce6\ud83d'}"
    expected_suffix = (
        '"a":[null,"",-0.0],"e":"é/\\u0001\\t📦\N{REPLACEMENT CHARACTER}"}'
    )
    normalized_df = documents.json_normalize(
        make_documents_df(spark, text, "{"), "id", "body"
    )
    assert_rows_equal(
        normalized_df,
        [
            (0, '{"z":{"gone":null},' + expected_suffix, '{"z":{},' + expected_suffix),
            (1, None, None),
        ],
    )


def test_path_extract_returns_only_scalars(spark):
    paths = {
        "text": ("a", "name"),
        "nested": ("name", 0, 0),
        "object": ("a",),
        "not_an_array": ("a.b", 0),
    }
    extracted_df = documents.json_path_extract(
        make_documents_df(spark, LENIENT_JSON, f"[{LENIENT_JSON}]", None),
        "id",
        "body",
        paths,
    )
    nulls = (None,) * len(paths)
    assert_rows_equal(
        extracted_df,
        [
            (0, True, 'd\'or "x"', "1E3", None, None),
            (1, True, *nulls),
            (2, False, *nulls),
        ],
    )


def test_deep_nesting_does_not_overflow_stack(spark):
    nested_df = make_documents_df(spark, "[" * 12_000 + "1" + "]" * 12_000)
    assert_rows_equal(
        documents.json_flatten(nested_df, "id", "body"), [(0, "[0]" * 12_000, "1")]
    )
    assert_rows_equal(
        documents.json_normalize(nested_df, "id", "body").drop("without_nulls"),
        nested_df.collect(),
    )


def parse_python_literal(text):
    """Parse lenient JSON as a Python expression with the names `true`, `false` and `null`.

    Serves as an independent reference parser.
    """

    def evaluate_node(node):
        match node:
            case ast.Dict():
                return {
                    evaluate_node(key): evaluate_node(member)
                    for key, member in zip(node.keys, node.values, strict=True)
                }
            case ast.List():
                return [evaluate_node(element) for element in node.elts]
            case ast.Name():
                return json.loads(node.id)
            case ast.Constant(value=str()):
                return node.value.encode("utf-16", "surrogatepass").decode("utf-16")
        return ast.literal_eval(node)

    try:
        document = evaluate_node(ast.parse((text or "").strip(), mode="eval").body)
    except (SyntaxError, ValueError):
        return None
    return document if isinstance(document, dict | list) else None


def iter_leaves(value, segments=()):
    if isinstance(value, dict | list):
        for segment, member in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from iter_leaves(member, (*segments, segment))
    else:
        yield segments, value


def path(segments, index_format="[{}]"):
    return "".join(
        index_format.format(segment) if isinstance(segment, int) else f".{segment}"
        for segment in segments
    ).removeprefix(".")


def standard(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def stringify_value(value):
    return value if value is None or isinstance(value, str) else standard(value)


def kind(value):
    type_by_first_char = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    return type_by_first_char.get(standard(value)[0], "number")


def without_nulls(document):
    return json.loads(
        standard(document),
        object_hook=lambda members: {k: v for k, v in members.items() if v is not None},
    )


def test_jobs_match_reference_parser_on_service_requests(spark, medium_shop, capsys):
    requests = {
        request_id: parse_python_literal(body)
        for request_id, body in query_duckdb(medium_shop, "FROM service_requests")
    }
    leaves = [
        (request_id, *leaf)
        for request_id, document in requests.items()
        if document is not None
        for leaf in iter_leaves(document)
    ]
    leaf_texts = {
        (request_id, segments): stringify_value(value)
        for request_id, segments, value in leaves
    }
    path_types = [
        (path(segments, "[]"), kind(value), request_id)
        for request_id, segments, value in leaves
    ]
    document_counts = Counter(path_type[:2] for path_type in set(path_types))
    expected = {
        jobs.json_flatten: [
            (request_id, path(segments), text)
            for (request_id, segments), text in leaf_texts.items()
        ],
        jobs.json_find_key: [
            (request_id, path(segments), text)
            for (request_id, segments), text in leaf_texts.items()
            if segments[-1] == "name"
        ],
        jobs.json_path_profile: [
            (*path_type, n, document_counts[path_type])
            for path_type, n in Counter(
                path_type[:2] for path_type in path_types
            ).items()
        ],
        jobs.json_path_extract: [
            (
                request_id,
                document is not None,
                *(
                    leaf_texts.get((request_id, segments))
                    for segments in jobs.REQUEST_PATHS.values()
                ),
            )
            for request_id, document in requests.items()
        ],
        jobs.json_normalize: [
            (
                (request_id, None, None)
                if document is None
                else (request_id, standard(document), standard(without_nulls(document)))
            )
            for request_id, document in requests.items()
        ],
        jobs.json_array_rows: [
            (request_id, index, kind(element), standard(element))
            for request_id, document in requests.items()
            for index, element in enumerate(
                document if isinstance(document, list) else []
            )
        ],
    }
    for job, rows in expected.items():
        assert rows
        assert_rows_equal(job(spark, medium_shop), rows)
        job(spark, medium_shop).explain()
        assert "Python" not in capsys.readouterr().out
