import hashlib
from collections import Counter

from tests.models.common import (
    both,
    parse_csv_table,
    decimal,
    last_segment,
    uploads,
    parse_xml_root,
)

_SIMPLE_GEOMETRY_TYPES = ("Point", "LineString", "Polygon")


def _iter_documents(tables, channel, *extensions):
    for file in uploads(tables, channel, *extensions):
        if (root := parse_xml_root(file["file_text"])) is not None:
            yield file, root


def _iter_properties(file, feature_no, fields):
    for field, value in fields.items():
        if (value or "").strip() not in ("", "None"):
            yield file["file_id"], feature_no, field, value.strip()


def _links(waypoint):
    return [link.get("href") for link in waypoint.findall("link") if link.get("href")]


def gpx_waypoint_properties(tables):
    for file, root in _iter_documents(tables, None, ".gpx"):
        for feature_no, waypoint in enumerate(root.findall("wpt"), 1):
            standard_tags = ("name", "desc", "type", "time", "ele", "cmt", "sym")
            fields = {
                child.tag: child.text
                for child in waypoint
                if child.tag in standard_tags
            }
            for child in waypoint.findall("extensions/*"):
                normalized_text = " ".join("".join(child.itertext()).split())
                fields[child.get("written")] = (
                    normalized_text if len(child) else child.text
                )
            if links := _links(waypoint):
                fields["link"] = ", ".join(dict.fromkeys([links[-1], *links]))
            yield from _iter_properties(file, feature_no, fields)


def extract_gpx_features(root):
    return (
        [(waypoint, "Point", [[waypoint]]) for waypoint in root.findall("wpt")]
        + [
            (route, "LineString", [route.findall("rtept")])
            for route in root.findall("rte")
        ]
        + [
            (
                track,
                "MultiLineString",
                [segment.findall("trkpt") for segment in track.findall("trkseg")],
            )
            for track in root.findall("trk")
        ]
    )


def gpx_geometries(tables):
    for file, root in _iter_documents(tables, None, ".gpx"):
        for feature_no, (element, geometry_type, lines) in enumerate(
            extract_gpx_features(root), 1
        ):
            name = (element.findtext("name") or "").strip() or None
            for line_no, line in enumerate(lines, 1):
                for vertex_no, vertex in enumerate(line, 1):
                    coords = decimal(vertex.get("lon")), decimal(vertex.get("lat"))
                    if None not in coords:
                        yield file[
                            "file_id"
                        ], feature_no, line_no, vertex_no, geometry_type, name, *coords


def kml_placemark_properties(tables):
    for file, root in _iter_documents(tables, None, ".kml"):
        for feature_no, placemark in enumerate(root.iter("Placemark"), 1):
            standard_tags = ("name", "description", "visibility", "styleUrl")
            fields = {
                child.tag: child.text
                for child in placemark
                if child.tag in standard_tags
            }
            fields |= {
                f"lookat_{child.tag}": child.text
                for child in placemark.findall("LookAt/*")
            }
            for data in placemark.findall("ExtendedData/Data"):
                if data.get("name"):
                    fields[data.get("name")] = data.findtext("value")
            if filenames := [
                last_segment(element.text.strip())
                for element in placemark.iter("attachment")
            ]:
                fields["attachments"] = ", ".join(filenames)
            yield from _iter_properties(file, feature_no, fields)


def kml_type(placemark):
    for child in placemark:
        if child.tag in _SIMPLE_GEOMETRY_TYPES:
            return child.tag
        if child.tag == "MultiGeometry":
            member_types = {member.tag for member in child}
            is_homogeneous = len(member_types) == 1 and member_types <= set(
                _SIMPLE_GEOMETRY_TYPES
            )
            return (
                "Multi" + member_types.pop() if is_homogeneous else "GeometryCollection"
            )
    return None


def kml_geometries(tables):
    for file, root in _iter_documents(tables, None, ".kml"):
        for feature_no, placemark in enumerate(root.iter("Placemark"), 1):
            for line_no, line in enumerate(placemark.iter("coordinates"), 1):
                for vertex_no, raw_coords in enumerate((line.text or "").split(), 1):
                    coords = [*map(decimal, raw_coords.split(",")), None, None][:3]
                    if (geometry_type := kml_type(placemark)) and None not in coords[
                        :2
                    ]:
                        yield file[
                            "file_id"
                        ], feature_no, line_no, vertex_no, geometry_type, *coords


def _read_exported_points(file):
    extension = file["file_path"].lower()[-4:]
    root = parse_xml_root(file["file_text"])
    if extension == ".csv":
        header, rows = parse_csv_table(file["file_text"])
        for row in (dict(zip(header, row)) for row in rows):
            text_values = [row.pop(name, None) for name in ("name", "desc", "time")]
            paths = (row.pop("attachments", None) or "").split("|")
            yield text_values, paths, [row.pop("lon", None), row.pop("lat", None)], row
    elif extension == ".gpx" and root is not None:
        for element in root.findall("wpt"):
            text_values = [element.findtext(name) for name in ("name", "desc", "time")]
            yield text_values, _links(element), [
                element.get("lon"),
                element.get("lat"),
            ], {}
    elif extension == ".kml" and root is not None:
        for element in root.iterfind(".//Placemark[Point]"):
            text_values = [
                element.findtext(name)
                for name in ("name", "description", "TimeStamp/when")
            ]
            coords = [*element.findtext("Point/coordinates", "").split(","), None][:2]
            yield text_values, [
                path.text for path in element.iter("attachment")
            ], coords, {}


def map_export_load(tables):
    points = {}
    for file in uploads(tables, "map_export"):
        for point_no, (text_values, paths, coords, extra_fields) in enumerate(
            _read_exported_points(file), 1
        ):
            fields = [
                value or None
                for value in (*text_values, ", ".join(map(last_segment, paths)))
            ]
            non_empty_extras = frozenset(
                item for item in extra_fields.items() if item[1]
            )
            target = file["target_name"]
            coords = [*map(decimal, coords)]
            if None not in coords:
                points[target, *fields, non_empty_extras] = (
                    file["file_id"],
                    point_no,
                    target,
                    *fields,
                    *coords,
                )
    return points.values()


def _get_attributes(element, *names):
    return [element.get(name) for name in names]


def _get_child_value(element, tag):
    return next((child.get("value") for child in element.findall(tag)), None)


def _extract_leg_columns(leg):
    member_names = [
        f"{member.get('givenName', '')} {member.get('familyName', '')}"
        for member in leg.findall("members")
    ]
    return [
        *_get_attributes(leg, "id", "startDate", "endDate"),
        _get_child_value(leg, "transportType"),
        ", ".join(name.strip() for name in member_names if name.strip()) or None,
        _get_child_value(leg, "mandate"),
    ]


def iter_patrol_observations(root):
    patrol_columns = [
        *_get_attributes(root, "id", "patrolType", "startDate", "endDate", "isArmed"),
        root.findtext("objective/description") or None,
        _get_child_value(root, "team"),
        root.findtext("comment") or None,
    ]
    for leg in root.findall("legs"):
        for day in leg.findall("days"):
            day_columns = _get_attributes(
                day, "date", "startTime", "endTime", "restMinutes"
            )
            for waypoint in day.findall("waypoints"):
                category_counts = Counter()
                waypoint_columns = _get_attributes(waypoint, "id", "x", "y", "time")
                for observation in waypoint.findall("groups[1]/observations"):
                    category = observation.get("categoryKey")
                    category_counts[category] += 1
                    composite_key = "_".join(
                        map(
                            str,
                            (
                                patrol_columns[0],
                                waypoint_columns[0],
                                category,
                                category_counts[category],
                            ),
                        )
                    )
                    coords = both(
                        decimal(waypoint_columns[1]), decimal(waypoint_columns[2])
                    )
                    columns = [
                        *patrol_columns,
                        *_extract_leg_columns(leg),
                        *day_columns,
                        *waypoint_columns,
                        category,
                        *coords,
                    ]
                    yield hashlib.md5(
                        composite_key.encode()
                    ).hexdigest(), columns, observation


def patrol_observations_load(tables):
    rows = {}
    for file, root in _iter_documents(tables, "patrol"):
        for row_id, columns, _ in iter_patrol_observations(root):
            rows[file["target_name"], row_id] = columns
    return [(*key, *columns, "SMART") for key, columns in rows.items()]


def patrol_attributes(tables):
    rows = {}
    for file, root in _iter_documents(tables, "patrol"):
        for row_id, _, observation in iter_patrol_observations(root):
            for attribute in observation.findall("attributes[@attributeKey]"):
                key = file["target_name"], row_id, attribute.get("attributeKey")
                if value := attribute.findtext("itemKey"):
                    rows[key] = "item", value, None
                elif value := attribute.findtext("dValue"):
                    rows[key] = "number", value, decimal(value)
                elif value := attribute.findtext("bValue"):
                    rows[key] = "boolean", str(value.lower() == "true").lower(), None
                elif value := attribute.findtext("sValue"):
                    rows[key] = "text", value, None
    return [(*key, *value) for key, value in rows.items()]
