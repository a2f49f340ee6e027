"""GeoJSON serialization, and parsing against explicit schemas, standalone or embedded in request documents.

``from_json`` is too permissive for validation: it coerces the number 7 to the string ``"7"``. Documents are
therefore parsed as variants and cast to the schema, which keeps a variant wherever the JSON type matters and
yields null wherever a field has the wrong structure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from landgauge.execution import spread
from landgauge.functions.crs import LON_LAT
from landgauge.functions.expressions import evaluate_once, is_in
from landgauge.functions.geometry import orient_polygons, reproject

GEOMETRY_SCHEMA = "struct<type: string, coordinates: variant>"
FEATURE_SCHEMA = (
    f"struct<id: variant, properties: variant, geometry: {GEOMETRY_SCHEMA}>"
)
COLLECTION_SCHEMA = f"struct<type: string, crs: struct<properties: struct<name: string>>, features: array<{FEATURE_SCHEMA}>>"
_REQUEST_SCHEMA_TEMPLATE = "struct<metric: variant, input: struct<parameters: variant, location: struct<value: {}>>>"
REQUEST_SCHEMA = _REQUEST_SCHEMA_TEMPLATE.format(COLLECTION_SCHEMA)

# A variant is limited to 128 MiB and can be several times the size of its JSON text. Documents above this threshold
# are therefore parsed with the fallback schemas below, using a separate variant for each feature and other field.
MAX_WHOLE_DOCUMENT_BYTES = 16 * 2**20
_COLLECTION_FALLBACK_SCHEMA = (
    "struct<type: variant, crs: variant, features: array<variant>>"
)
_FALLBACK_SCHEMAS = {
    COLLECTION_SCHEMA: _COLLECTION_FALLBACK_SCHEMA,
    REQUEST_SCHEMA: _REQUEST_SCHEMA_TEMPLATE.format(_COLLECTION_FALLBACK_SCHEMA),
}
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# A variant stores a number with an exponent or more than 38 digits as a double. To avoid losing precision, the
# number is parsed as a string prefixed with this tag.
_PRECISION_LOSS_PATTERN = r"\d[eE][-+\d]|[\d.]{39}"
_NUMBER_TAG = "number-as-written-5d41c0a7e2b94f63:"
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[-+.\deE]*+)'


def parse_document(text: str, schema: str) -> str:
    """Return SQL that parses the text as a struct of the schema, or null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed as the first
    element of a two-element array and accepted only if the next element is the text's own hash.
    """
    parsed_pair = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    is_complete = f"try_variant_get(pair, '$[1]', 'bigint') = xxhash64({text})"
    parsed = f"transform(array({parsed_pair}), pair -> if({is_complete}, try_variant_get(pair, '$[0]', '{schema}'), NULL))[0]"
    if schema not in _FALLBACK_SCHEMAS:
        return parsed
    return f"if(octet_length({text}) > {MAX_WHOLE_DOCUMENT_BYTES}, {_parse_with_fallback_schema(text, schema)}, {parsed})"


def with_exact_properties(requests: DataFrame, text: str, collection: str) -> DataFrame:
    """Reparse the feature properties of requests whose numbers may have lost precision."""
    tagged = (
        f"""regexp_replace({text}, r'{_NEXT_NUMBER_PATTERN}', '$1"{_NUMBER_TAG}$2"')"""
    )
    reparsed = (
        f"{parse_document('tagged', REQUEST_SCHEMA)}.input.location.value.features"
    )
    exact_features = f"zip_with({collection}.features, {reparsed}, (own, other) -> struct(own.id, other.properties, own.geometry))"
    features = f"if(tagged IS NULL, {collection}.features, CAST({exact_features} AS array<{FEATURE_SCHEMA}>))"
    return (
        requests.withColumn(
            "tagged",
            expr(
                evaluate_once(
                    f"if({text} RLIKE r'{_PRECISION_LOSS_PATTERN}', {tagged}, NULL)"
                )
            ),
        )
        .withColumn(collection, col(collection).withField("features", expr(features)))
        .drop("tagged")
    )


def json_string(variant: str) -> str:
    """Return SQL for the unescaped value of a JSON string, or null for any other JSON type."""
    return (
        f"if(schema_of_variant({variant}) = 'STRING', CAST({variant} AS string), NULL)"
    )


def json_members(variant: str) -> str:
    """Return SQL for the members of a JSON object as a map of variants, or null for any other JSON type."""
    return f"try_cast({variant} AS map<string, variant>)"


def parse_polygons(geometry: str) -> str:
    """Return SQL converting a parsed Polygon or MultiPolygon to nested vertices. Malformed coordinates become null."""
    rings_type = "array<array<array<double>>>"
    positions = f"""CASE
        WHEN NOT to_json({geometry}.coordinates) RLIKE r'^[-+.,0-9E\\[\\]]*$' THEN NULL
        WHEN {geometry}.type = 'Polygon' THEN array(try_cast({geometry}.coordinates AS {rings_type}))
        WHEN {geometry}.type = 'MultiPolygon' THEN try_cast({geometry}.coordinates AS array<{rings_type}>)
    END"""
    vertex = "if(array_size(xy) >= 2 AND forall(xy, n -> n IS NOT NULL), named_struct('x', xy[0], 'y', xy[1]), NULL)"
    return f"transform({positions}, part -> transform(part, ring -> transform(ring, xy -> {vertex})))"


def explode_features(
    documents: DataFrame, collection: str, key: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode a parsed collection into one row per feature, or one row with a null ``zone_ord`` if it has none.

    Each row contains the document identifier ``key``, the ``keep_columns``, the collection's ``crs`` and
    ``feature_count`` (null if it is not a FeatureCollection), and the feature's ``zone_ord``, ``zone_id``,
    ``is_polygonal``, ``polygons``, ``props_json`` and ``property_count``. Values with the wrong type or
    nesting become null. Features are repartitioned before their coordinates are parsed, so one very large
    document doesn't cause a straggler task.
    """
    features = (
        f"if({collection}.type = 'FeatureCollection', {collection}.features, NULL)"
    )
    property_count = f"array_size(map_keys({json_members('feature.properties')}))"
    properties_json = f"""regexp_replace(to_json(feature.properties), '"{_NUMBER_TAG}([^"]*)"', '$1')"""
    exploded = (
        documents.selectExpr(
            key,
            *keep_columns,
            f"{collection}.crs.properties.name AS crs",
            f"{features} AS features",
        )
        .selectExpr("*", "bigint(array_size(features)) AS feature_count")
        .selectExpr(
            key,
            *keep_columns,
            "crs",
            "feature_count",
            "posexplode_outer(features) AS (position, feature)",
        )
    )
    return spread(exploded, key, "position").selectExpr(
        key,
        *keep_columns,
        "crs",
        "feature_count",
        "bigint(position) AS zone_ord",
        f"{json_string('feature.id')} AS zone_id",
        f"{is_in('feature.geometry.type', ['Polygon', 'MultiPolygon'])} AS is_polygonal",
        f"{parse_polygons('feature.geometry')} AS polygons",
        f"if({property_count} IS NULL, NULL, {properties_json}) AS props_json",
        f"{property_count} AS property_count",
    )


def serialize_feature(
    feature_id: str, polygons: str, crs: str, properties: Sequence[str]
) -> str:
    """Return SQL serializing a valid zone as a GeoJSON feature in degrees, with RFC 7946 winding and explicit nulls."""
    oriented = orient_polygons(reproject(polygons, crs, LON_LAT))
    positions = f"transform({oriented}, part -> transform(part, ring -> transform(ring, at -> array(at.x, at.y))))"
    feature = f"""named_struct(
        'type', 'Feature',
        'id', {feature_id},
        'properties', struct({", ".join(properties)}),
        'geometry', named_struct('type', 'MultiPolygon', 'coordinates', {positions})
    )"""
    return f"to_json({feature}, map('ignoreNullFields', 'false'))"


def _parse_with_fallback_schema(text: str, schema: str) -> str:
    """Return SQL that validates the JSON syntax in one pass and extracts the fields matching the schema in another."""
    text_with_hash = (
        f"""concat('[', {text}, ',{{"document hash":"', xxhash64({text}), '"}}]')"""
    )
    parsed_pair = f"from_json({text_with_hash}, 'array<struct<`document hash`: string>>', {_STRICT_JSON_OPTIONS})"
    is_complete = f"get(pair, 0) IS NOT NULL AND get(pair, 1).`document hash` = string(xxhash64({text}))"
    parsed_fields = (
        f"from_json({text}, '{_FALLBACK_SCHEMAS[schema]}', {_STRICT_JSON_OPTIONS})"
    )
    return f"if(exists(array({parsed_pair}), pair -> {is_complete}), try_cast({parsed_fields} AS {schema}), NULL)"
