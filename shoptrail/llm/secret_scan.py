"""Detect credentials and classify them by ownership, using only built-in Spark SQL functions.

A value published by many owners is treated as an example copied from documentation. A random-looking value with a
single owner is probably live. Values are compared by SHA-256, so plaintext is never shuffled, stored or returned.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shoptrail.operators.skew import lookup_join
from shoptrail.reuse import materialize


class SecretRule(NamedTuple):
    """A regex detection rule. A match is valid if capture group `value_group` has at least `min_length` characters."""

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
"""Rules whose matches are reported regardless of verdict."""

WEAK_RULES = (
    SecretRule("login", r"(?<=://)[^\s:/@]++:([^\s/@]++)(?=@)", 1, 6),
    SecretRule(
        "opaque",
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*?[0-9])(?=[\w-]*?[a-z])(?=[\w-]*?[A-Z])[\w-]++",
    ),
)
"""Rules for URL credentials and long mixed-case alphanumeric strings. Only `live` matches are reported."""

KINDS = [rule.kind for rule in BASE_RULES + WEAK_RULES]

# Substrings that mark a value as a placeholder rather than a real credential.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|123456"
)
_MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    docs_df: DataFrame, repository: Column, owner: Column, min_example_owners: int = 3
) -> DataFrame:
    """Return each input row's `doc_id` and the `secrets` in its `text`, sorted by start and then in `KINDS` order.

    Each secret has a `kind`, the `start` and exclusive `end` of the match in code points, the `value_sha256`, the
    corpus-wide counts of distinct `repositories` and `owners` that have the value, and a `verdict`:

    - `example`: has at least `min_example_owners` owners;
    - `placeholder`: does not look random;
    - `shared`: has multiple owners, but fewer than `min_example_owners`;
    - `live`: looks random and has a single owner, in any number of repositories.

    Matches of the same kind are leftmost and non-overlapping. Null and empty texts have no matches, and texts are
    never truncated. Null owners count as one owner, and an owner's null repositories as one repository. Duplicate
    rows and rows with a null id are preserved and do not inflate owner counts. Other columns are ignored, and empty
    input returns an empty result.
    """
    text = coalesce("text", lit(""))
    input_df = docs_df.select(
        "doc_id",
        text.alias("text"),
        repository.alias("repository"),
        owner.alias("owner"),
    )
    scanned_df = materialize(
        _with_matches(input_df).withColumn("row_no", monotonically_increasing_id()),
        "matches",
    )
    candidates_df = materialize(_extract_candidates(scanned_df), "candidates")

    verdict = (
        when(col("owners") >= min_example_owners, "example")
        .when(~col("looks_random"), "placeholder")
        .when(col("owners") > 1, "shared")
        .otherwise("live")
    )
    kind = lit(KINDS)[col("rule")].alias("kind")
    secret = struct(
        kind, "start", "end", "value_sha256", "repositories", "owners", "verdict"
    ).alias("secret")
    secrets_df = (
        lookup_join(
            candidates_df, count_repositories_and_owners(candidates_df), "value_sha256"
        )
        .withColumn("verdict", verdict)
        .filter((col("rule") < len(BASE_RULES)) | (col("verdict") == "live"))
        .groupBy("row_no")
        .agg(
            sort_array(collect_list(struct("start", "rule", secret)))["secret"].alias(
                "secrets"
            )
        )
    )
    joined_df = scanned_df.select("row_no", "doc_id").join(secrets_df, "row_no", "left")
    return joined_df.select("doc_id", coalesce("secrets", array()).alias("secrets"))


def count_repositories_and_owners(candidates_df: DataFrame) -> DataFrame:
    """Count distinct `repositories` and `owners` per `value_sha256`, with partial aggregation before each shuffle."""
    locations_df = candidates_df.select(
        "value_sha256", "owner", "repository"
    ).distinct()
    per_owner_df = locations_df.groupBy("value_sha256", "owner").count()
    return per_owner_df.groupBy("value_sha256").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )


def _with_matches(docs_df: DataFrame) -> DataFrame:
    """Replace `text` with `matches`, recording each match's length and the gap since its rule's previous match."""
    rules = BASE_RULES + WEAK_RULES
    matches_df = docs_df.withColumns(
        {rule.kind: regexp_extract_all("text", lit(rule.pattern), 0) for rule in rules}
    )

    def build_match_structs(rule_index: int, rule: SecretRule) -> Column:
        values = regexp_extract_all("text", lit(rule.pattern), rule.value_group)
        gaps = F.slice(split("text", rule.pattern), 1, size(rule.kind))
        matches = transform(
            arrays_zip(
                col(rule.kind).alias("whole"), values.alias("value"), gaps.alias("gap")
            ),
            lambda match, match_index: struct(
                lit(rule_index).alias("rule"),
                match_index.alias("place"),
                length(match["gap"]).alias("gap"),
                length(match["whole"]).alias("length"),
                (length(match["value"]) >= rule.min_length).alias("counts"),
                sha2(match["value"], 256).alias("value_sha256"),
                _looks_random(match["value"]).alias("looks_random"),
            ),
        )
        return when(size(rule.kind) > 0, matches).otherwise(array())

    matches = concat(
        *(
            build_match_structs(rule_index, rule)
            for rule_index, rule in enumerate(rules)
        )
    )
    return matches_df.select("doc_id", "repository", "owner", matches.alias("matches"))


def _looks_random(value: Column) -> Column:
    has_enough_distinct_chars = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        has_enough_distinct_chars
        & value.rlike("[0-9]|[a-z][A-Z]|^AKIA")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _extract_candidates(scanned_df: DataFrame) -> DataFrame:
    """Return one row per valid match with its offsets, dropping redundant weak matches contained in a base match."""
    rule_window = (
        Window.partitionBy("row_no", "rule")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_window = (
        Window.partitionBy("row_no")
        .orderBy("start", "rule")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_base = col("rule") < len(BASE_RULES)
    return (
        scanned_df.select("row_no", "repository", "owner", inline("matches"))
        .repartition("row_no")
        .withColumn("end", F.sum(col("gap") + col("length")).over(rule_window))
        .withColumn("start", col("end") - col("length"))
        .filter("counts")
        .withColumn(
            "covered_to", F.max(when(is_base, col("end")).otherwise(0)).over(doc_window)
        )
        .filter(is_base | (col("end") > col("covered_to")))
        .select(
            "row_no",
            "repository",
            "owner",
            "rule",
            "start",
            "end",
            "value_sha256",
            "looks_random",
        )
    )
