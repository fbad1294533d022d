"""URL allowlists and blocklists, matched using hashed host-suffix and path-prefix expressions.

Each URL is expanded into every ``host suffix + path prefix`` that could match a rule. These are
joined to the rules on the first four bytes of their SHA-256, matches are verified against the full
digest, and the longest verified rule applies. Using an equi-join scales to rule lists of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.expressions import alias_columns
from fieldlake.llm.frames import ascii_lower, null_to_empty, stage

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(host, path, verdict)`` rules. Read long lists from files."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<host: string, path: string, verdict: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def _hash_prefix(hex_digits: int) -> Column:
    return (
        F.conv(F.substring("digest", 1, hex_digits), 16, 10)
        .cast("long")
        .alias("prefix")
    )


def _hash_rules(rules_df: DataFrame, prefix_digits: int) -> DataFrame:
    host = ascii_lower("host")
    path = null_to_empty("path")
    verdict = F.col("verdict")
    valid_df = rules_df.filter(
        host.rlike(r"\A[^/?#]+\z") & path.rlike(r"\A(/|\z)") & verdict.isin(*VERDICTS)
    )
    rule = F.concat(host, path)
    precedence = alias_columns(
        length=F.length(rule), verdict=verdict, host_length=F.length(host), rule=rule
    )
    return valid_df.select(
        *alias_columns(
            labels=F.size(F.split(host, r"\.")),
            path_length=F.length(path),
            digest=F.sha2(rule, 256),
            decision=F.struct(*precedence),
        )
    ).select("*", _hash_prefix(prefix_digits))


def _url_lookup_expressions(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build the cross product of host suffixes and path prefixes, for sizes used by the rules."""

    def distinct_substrings(sizes: list[int], extract) -> Column:
        return F.array_distinct(F.transform(F.lit(sizes).cast("array<int>"), extract))

    hosts = distinct_substrings(
        label_counts,
        lambda n: F.call_function("substring_index", "host", F.lit("."), -n),
    )
    paths = distinct_substrings(path_lengths, lambda n: F.left("path", n))
    return F.flatten(
        F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p)))
    )


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return ``(page_id, url, host, path, rule, verdict)`` for each ``(page_id, url)`` row.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased,
    and the path from there to ``?``, ``#`` or the end. A rule ``(host, path, verdict)`` matches
    URLs on its host or any subdomain whose path starts with the rule's path. The longest rule takes
    precedence; ties prefer a block, then the longer host. If no rule matches, ``rule`` is null and
    the verdict is ``default``.

    A null or empty URL, or one without ``://``, has an empty host and path and matches no rule. The
    number of lookup expressions is bounded regardless of URL length. Null and duplicate ids are
    preserved, other columns are ignored, and empty input gives empty output. A rule's null path is
    treated as empty and matches all paths. Rules with a missing host, an unknown verdict or an
    invalid path are ignored.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"default is one of {VERDICTS}, and prefix_bytes is from 1 to 7"
        )
    hashed_rules_df = stage(_hash_rules(rules_df, 2 * prefix_bytes))
    label_counts, path_lengths = hashed_rules_df.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()

    urls_df = pages_df.select(
        "page_id",
        "url",
        *alias_columns(
            host=ascii_lower(F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 1)),
            path=F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 2),
        ),
    )
    expression = F.explode(
        _url_lookup_expressions(sorted(label_counts), sorted(path_lengths))
    )
    probes_df = (
        urls_df.select("page_id", "host", "path", expression.alias("expression"))
        .withColumn("digest", F.sha2("expression", 256))
        .select("page_id", "host", "path", "expression", _hash_prefix(2 * prefix_bytes))
    )
    # Use a struct as the join key so that the comparison is null-safe for page_id.
    page_key = F.struct("page_id", "host", "path").alias("page")
    verified = F.when(F.sha2("expression", 256) == F.col("digest"), F.col("decision"))
    decisions_df = (
        probes_df.join(hashed_rules_df, "prefix")
        .groupBy(page_key)
        .agg(F.max(verified).alias("decision"))
    )
    return (
        urls_df.select("*", page_key)
        .join(decisions_df, "page", "left")
        .select(
            *urls_df.columns,
            "decision.rule",
            F.coalesce("decision.verdict", F.lit(default)).alias("verdict"),
        )
    )
