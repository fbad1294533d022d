"""Read ranger patrol XML, a hierarchy of patrol, legs, days, waypoints and observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions import cells, geo, json_nodes
from fieldlake.functions import xml_paths as xml
from fieldlake.functions.expressions import let
from fieldlake.functions.text import empty_to_null, strip, to_double
from fieldlake.operators.faults import flag_faults
from fieldlake.operators.projection import explode_numbered
from fieldlake.sources.xml_documents import RecordSpec, read_documents

# Output columns for each level of the hierarchy, mapped to their XML extractors.
_MEMBER = xml.record(
    given=xml.attribute("givenName"), family=xml.attribute("familyName")
)
_PATROL = {
    "patrol_id": xml.attribute("id"),
    "patrol_type": xml.attribute("patrolType"),
    "patrol_start_date": xml.attribute("startDate"),
    "patrol_end_date": xml.attribute("endDate"),
    "patrol_is_armed": xml.attribute("isArmed"),
    "patrol_description": xml.text("objective/description"),
    "patrol_team": xml.attribute("value", "team"),
    "patrol_comment": xml.text("comment"),
}
_LEG = {
    "leg_id": xml.attribute("id"),
    "leg_start_date": xml.attribute("startDate"),
    "leg_end_date": xml.attribute("endDate"),
    "leg_transport_type": xml.attribute("value", "transportType"),
    "leg_members": xml.extract_each("members", _MEMBER),
    "leg_mandate": xml.attribute("value", "mandate"),
}
_DAY = {
    "day_date": xml.attribute("date"),
    "day_start_time": xml.attribute("startTime"),
    "day_end_time": xml.attribute("endTime"),
    "day_rest_minutes": xml.attribute("restMinutes"),
}
_WAYPOINT = {
    f"waypoint_{name}": xml.attribute(name) for name in ("id", "x", "y", "time")
}
CONTEXT_COLUMNS = [*_PATROL, *_LEG, *_DAY, *_WAYPOINT, "category"]

# Attribute value types and their XML tags, in order of precedence.
_VALUE_KINDS = {
    "item": "itemKey",
    "number": "dValue",
    "boolean": "bValue",
    "text": "sValue",
}

_ATTRIBUTE = xml.record(
    key=xml.attribute("attributeKey"),
    **{kind: xml.text(tag) for kind, tag in _VALUE_KINDS.items()},
)
_ATTRIBUTES = xml.extract_each("attributes[@attributeKey]", _ATTRIBUTE)
_OBSERVATION = xml.record(category=xml.attribute("categoryKey"), attributes=_ATTRIBUTES)
_OBSERVATIONS = xml.first("groups", xml.extract_each("observations", _OBSERVATION))
_WAYPOINTS = xml.extract_each(
    "waypoints", xml.record(**_WAYPOINT, observations=_OBSERVATIONS)
)
_DAYS = xml.extract_each("days", xml.record(**_DAY, waypoints=_WAYPOINTS))
_DOCUMENT = xml.record(
    **_PATROL, legs=xml.extract_each("legs", xml.record(**_LEG, days=_DAYS))
)
_RECORDS = RecordSpec(
    ["waypoints"], ["legs/days/waypoints/groups[1]/observations"], context=True
)


def _extract_typed_value(attribute: Column) -> Column:
    """Return ``struct<key, value, kind>`` for the first non-empty value type, or null if none."""
    values = {kind: attribute[kind] for kind in _VALUE_KINDS}
    values["boolean"] = (F.lower(attribute["boolean"]) == "true").cast("string")

    def build_candidate(kind: str) -> Column:
        typed_entry = cells.entry(attribute["key"], values[kind]).withField(
            "kind", F.lit(kind)
        )
        return F.when(attribute[kind] != "", typed_entry)

    return F.coalesce(*map(build_candidate, _VALUE_KINDS))


def _is_literal(attribute: Column) -> Column:
    kind = attribute["kind"]
    return (kind == "boolean") | (
        (kind == "number") & json_nodes.is_json_number(attribute["value"])
    )


def _number_within_category(observations: Column) -> Column:
    """Add ``nth`` to each of a waypoint's observations: its 1-based rank within its category."""

    def compute_ranks(sorted_entries: Column) -> Column:
        def mark_group_start(entry: Column, index: Column) -> Column:
            is_first = ~F.get(sorted_entries, index - 1)["key"].eqNullSafe(entry["key"])
            return F.when(is_first, index)

        def rank_groups(group_starts: Column) -> Column:
            def rank_group(start: Column, group_index: Column) -> Column:
                end = F.coalesce(
                    F.get(group_starts, group_index + 1), F.size(sorted_entries)
                )
                return F.sequence(F.lit(1), end - start)

            return F.flatten(F.transform(group_starts, rank_group))

        ranks = let(
            F.array_compact(F.transform(sorted_entries, mark_group_start)), rank_groups
        )
        return F.sort_array(F.zip_with(sorted_entries["value"], ranks, cells.entry))[
            "value"
        ]

    # Sort by category to number each contiguous group, then sort by index to restore the order.
    entries = F.transform(
        observations, lambda obs, index: cells.entry(F.array(obs["category"]), index)
    )
    ranks = let(F.sort_array(entries), compute_ranks)
    return F.zip_with(observations, ranks, lambda obs, rank: obs.withField("nth", rank))


def _format_member_names(members_column: str) -> Column:
    names = F.transform(
        members_column,
        lambda member: strip(F.concat_ws(" ", member["given"], member["family"])),
    )
    return empty_to_null(F.array_join(F.array_remove(names, ""), ", "))


def _explode_level(df: DataFrame, level: str) -> DataFrame:
    exploded_df = explode_numbered(df, f"{level}s", f"{level}_no", level, outer=True)
    return exploded_df.select("*", f"{level}.*").drop(f"{level}s", level)


def read_patrols(files: DataFrame) -> DataFrame:
    """Return one row per observation, with ``CONTEXT_COLUMNS`` from its ancestor elements.

    Adds ``row_id`` (stable across repeated exports), ``lon``, ``lat``, the typed ``attributes``,
    ``geometry``, ``properties``, ``literals``, and ``written_at``, a sort key for the observation's
    position in the file.
    """
    waypoints = F.flatten(F.flatten("document.legs.days")["waypoints"])
    df = flag_faults(
        read_documents(files, _DOCUMENT, _RECORDS),
        malformed=F.col("document").isNull(),
        no_observations=~F.exists(
            waypoints, lambda waypoint: F.get(waypoint["observations"], 0).isNotNull()
        ),
    )
    df = df.select("*", "document.*").withColumns(
        {
            "patrol_description": empty_to_null("patrol_description"),
            "patrol_comment": empty_to_null("patrol_comment"),
            "legs": F.when(F.col("fault").isNull(), F.col("legs")),
        }
    )
    df = _explode_level(df, "leg").withColumn(
        "leg_members", _format_member_names("leg_members")
    )
    df = _explode_level(_explode_level(df, "day"), "waypoint").withColumns(
        {
            "observations": _number_within_category(F.col("observations")),
            "place": geo.place(to_double("waypoint_x"), to_double("waypoint_y")),
        }
    )
    df = _explode_level(df, "observation").filter(
        "observation_no IS NOT NULL OR fault IS NOT NULL"
    )

    position_columns = ["leg_no", "day_no", "waypoint_no", "observation_no"]
    id_parts = F.array(
        "patrol_id", "waypoint_id", "category", F.col("nth").cast("string")
    )
    attribute_values = cells.from_entries(
        F.transform("attributes", lambda attr: attr.dropFields("kind"))
    )
    return (
        df.withColumn(
            "attributes",
            F.array_compact(F.transform("attributes", _extract_typed_value)),
        )
        .withColumns(
            {
                "row_id": F.md5(F.array_join(id_parts, "_", "None")),
                "written_at": F.array("counted_before", *position_columns),
                "lon": F.col("place.lon"),
                "lat": F.col("place.lat"),
                "geometry": geo.point("place.lon", "place.lat"),
                "properties": cells.merge_cells(
                    cells.of(*CONTEXT_COLUMNS), attribute_values
                ),
                "literals": cells.from_entries(
                    F.transform(
                        F.filter("attributes", _is_literal),
                        lambda attr: attr.dropFields("kind"),
                    )
                ),
            }
        )
        .drop("counted_before", "document", "place", "nth", *position_columns)
    )
