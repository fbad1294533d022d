"""Sanitize arbitrary Unicode text into table, column and file names."""

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fieldlake.functions.expressions import ColumnOrName, as_column, let, alias_columns
from fieldlake.functions.text import WHITE_SPACE, empty_to_null

# PostgreSQL truncates identifiers longer than this.
MAX_NAME_LENGTH = 63


def normalize(text: ColumnOrName, form: str) -> Column:
    """Apply Unicode normalization (NFC, NFD, NFKC or NFKD), for which Spark has no built-in."""

    @F.arrow_udf(StringType())
    def unicode_normalize(texts: pa.Array) -> pa.Array:
        normalized = [
            item and unicodedata.normalize(form, item) for item in texts.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return unicode_normalize(text)


def snake_case(name: ColumnOrName) -> Column:
    """Convert a name to snake case, e.g. ``GPSFixType`` to ``gps_fix_type``."""
    return F.lower(F.regexp_replace(name, r"[a-z](?=[A-Z])|[A-Z](?=[A-Z][a-z])", "$0_"))


def _strip_accents(name: Column) -> Column:
    return F.regexp_replace(normalize(name, "NFD"), "[\u0300-\u036f]", "")


def _keep_word_characters(decomposed: Column, original: Column) -> Column:
    """Keep letters, numbers, marks and ``_``; trim outer underscores absent from ``original``."""
    name = normalize(F.regexp_replace(decomposed, r"[^\p{L}\p{N}\p{M}_]", ""), "NFC")
    name = F.regexp_replace(
        name, "^_+", F.when(original.startswith("_"), "$0").otherwise("")
    )
    name = F.regexp_replace(
        name, r"_+\z", F.when(original.endswith("_"), "$0").otherwise("")
    )
    return F.regexp_replace(name, r"^_*+\z", "_")


def identifier(
    name: ColumnOrName,
    separator: str = "_",
    *,
    max_length: int = MAX_NAME_LENGTH,
    snake: bool = True,
    leading_letter: bool = True,
) -> Column:
    """Sanitize a name for use as a table, column or file name.

    Latin accents are stripped, while other scripts keep their combining marks. Spaces, dashes, dots
    and slashes become ``separator``. ``snake`` converts the name to snake case. ``leading_letter``
    prepends an underscore if the name starts with neither a letter nor an underscore.
    """
    name = as_column(name)
    unaccented = _strip_accents(name)
    words = F.regexp_replace(
        snake_case(unaccented) if snake else unaccented, r"[ ./-]", separator
    )
    sanitized = _keep_word_characters(words, name)
    if leading_letter:
        sanitized = F.regexp_replace(sanitized, r"^(?![\p{L}_])", "_")
    return F.substring(sanitized, 1, max_length)


def column_name(
    key: ColumnOrName, leaf_first: Column, replacements: Sequence[tuple[str, str]] = ()
) -> Column:
    """Derive a column name from a source key, preserving case. Collisions are not resolved here.

    With ``leaf_first``, ``site/village`` becomes ``village__site``, so truncating a long form path
    drops its outer groups rather than the question name. ``replacements`` are then applied in
    order, and can substitute symbols such as ``%`` that would otherwise be stripped.
    """
    key = as_column(key)
    key = F.when(leaf_first, F.array_join(F.reverse(F.split(key, "/")), "/")).otherwise(
        key
    )
    for old, new in replacements:
        key = F.replace(key, F.lit(old), F.lit(new))
    key = F.regexp_replace(key, "[$/]", "__")
    return F.substring(
        _keep_word_characters(_strip_accents(key), key), 1, MAX_NAME_LENGTH
    )


def snake_case_columns(keys: ColumnOrName, reserved: Sequence[str] = ()) -> Column:
    """Convert an array of keys to unique snake-case names, keeping order, avoiding ``reserved``.

    Names over the length limit are truncated and suffixed with ``_1``. Colliding names are
    suffixed with ``_2``, ``_3`` and so on.
    """
    reserved_names = F.lit(list(reserved)).cast("array<string>")

    def truncate(base: Column) -> Column:
        is_too_long = F.length(base) > MAX_NAME_LENGTH
        return F.when(is_too_long, F.substring(base, 1, MAX_NAME_LENGTH - 2)).otherwise(
            base
        )

    def append_unique_name(used: Column, base: Column) -> Column:
        name = F.when(
            truncate(base) != base, F.concat(truncate(base), F.lit("_1"))
        ).otherwise(base)
        suffixed = F.transform(
            F.sequence(F.lit(2), F.size(used) + 2),
            lambda n: F.concat_ws("_", truncate(base), n.cast("string")),
        )
        fallback = F.when(
            F.array_contains(used, name), F.array_except(suffixed, used)[0]
        )
        return F.concat(used, F.array(fallback.otherwise(name)))

    def to_candidate(base: Column, index: Column) -> Column:
        stem = F.regexp_replace(truncate(base), r"(?:_\d++)++\z", "")
        return F.struct(*alias_columns(family=stem, place=index, base=base))

    def resolve_collisions(group: Column) -> Column:
        names = F.aggregate(group["base"], reserved_names, append_unique_name)
        return F.transform(
            group,
            lambda x, i: F.struct(
                *alias_columns(place=x["place"], name=names[i + len(reserved)])
            ),
        )

    def group_by_stem(candidates: Column) -> Column:
        def mark_group_start(candidate: Column, i: Column) -> Column:
            return F.when(
                ~F.get(candidates, i - 1)["family"].eqNullSafe(candidate["family"]), i
            )

        def slice_groups(starts: Column) -> Column:
            ends = F.slice(
                F.array_append(starts, F.size(candidates)), 2, F.size(starts)
            )
            return F.zip_with(
                starts,
                ends,
                lambda start, end: F.slice(candidates, start + 1, end - start),
            )

        return let(
            F.array_compact(F.transform(candidates, mark_group_start)), slice_groups
        )

    def make_unique(bases: Column) -> Column:
        within_limit = F.filter(bases, lambda base: F.length(base) <= MAX_NAME_LENGTH)
        all_valid = F.size(F.array_except(within_limit, reserved_names)) == F.size(
            bases
        )
        # Names can only collide if they share a stem (the name without numeric suffixes, stored
        # as ``family``), so each stem group is resolved independently.
        groups = let(F.sort_array(F.transform(bases, to_candidate)), group_by_stem)
        resolved = F.sort_array(F.flatten(F.transform(groups, resolve_collisions)))
        return F.when(all_valid, bases).otherwise(resolved["name"])

    bases = F.transform(
        keys, lambda key: F.replace(snake_case(key), F.lit("-"), F.lit("_"))
    )
    return let(bases, make_unique)


def table_name(name: ColumnOrName, suffix: Column | str = "") -> Column:
    """Build a lowercase table name, truncated so that a companion table keeps its full suffix."""
    suffix = F.lit(suffix)
    return F.concat(F.left(F.lower(name), MAX_NAME_LENGTH - F.length(suffix)), suffix)


def unique_table_name(name: ColumnOrName, suffix: Column | str = "") -> Column:
    """Build a table name that is unique to the raw ``name`` for a given suffix.

    Case is preserved, and a name that must be truncated gets a hash of the full name appended.
    """
    name, suffix = as_column(name), F.lit(suffix)
    hash_suffix = F.concat(F.lit("~"), F.substring(F.md5(name), 1, 12), suffix)
    full_name = F.concat(name, suffix)
    return F.when(F.length(full_name) <= MAX_NAME_LENGTH, full_name).otherwise(
        F.concat(F.left(name, MAX_NAME_LENGTH - F.length(hash_suffix)), hash_suffix)
    )


def slug(text: ColumnOrName, ascii_only: bool = True) -> Column:
    """Slugify text into a lowercase, dash-separated file name; ``unnamed`` if nothing remains."""
    if ascii_only:
        text = F.regexp_replace(normalize(text, "NFKD"), r"\P{ASCII}", "")
    else:
        text = normalize(text, "NFKC")
    cleaned = F.regexp_replace(F.lower(text), rf"[^\p{{L}}\p{{N}}_{WHITE_SPACE}-]", "")
    dashed = F.btrim(F.regexp_replace(cleaned, f"[{WHITE_SPACE}-]+", "-"), F.lit("-_"))
    return F.coalesce(empty_to_null(dashed), F.lit("unnamed"))


def is_tileset_id(name: ColumnOrName) -> Column:
    return as_column(name).rlike(r"^[a-z0-9-]{1,32}\z")


def folder_name(name: ColumnOrName) -> Column:
    """Build a portable path segment. Safe names are unchanged; others get a hash for uniqueness."""
    name = as_column(name)
    prefix = F.substring(F.regexp_replace(name, r"[^\w-]+", "_"), 1, 60)
    return F.when(name.rlike(r"^[\w-]{1,160}\z"), name).otherwise(
        F.concat(prefix, F.lit("~"), F.md5(name))
    )
