"""Test request validation and processing. All documents, including the malformed ones, are synthetic test data."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from landgauge.errors import DataQualityError
from landgauge.plans import requests
from tests.support.compare import (
    assert_matches_sql,
    collect_as_dict,
    collect_sorted_rows,
    run_reference_sql,
    read_output_table,
)
from tests.support.world import MERCATOR, feature, rectangle, request_document, ring

SQUARE = rectangle(0, -30, 30, 0)
PLOT_FEATURE = feature("plot", SQUARE)


def run_validation_cases(job, spark, world, cases):
    """Run a validation job on ``{verdict: documents}`` and return actual and expected ``(verdict, document)`` pairs."""
    expected = [
        (verdict, document)
        for verdict, documents in cases.items()
        for document in documents
    ]
    for index, (_, document) in enumerate(expected * 2):
        world.request(index % len(expected), document)
    actual_verdicts = collect_as_dict(job(spark, world.save()), "request_id", "verdict")
    return [
        (actual_verdicts[index], document)
        for index, (_, document) in enumerate(expected)
    ], expected


@pytest.fixture(params=["whole", "in parts"])
def either_parser(request, monkeypatch):
    """Run the test with both the whole-document parser and the chunked parser used for large documents."""
    if request.param == "in parts":
        monkeypatch.setattr("landgauge.sources.geojson.MAX_WHOLE_DOCUMENT_BYTES", -1)


def test_parameter_validation_enforces_json_types(spark, world, either_parser):
    def make_request(metric, parameters):
        return f'{{"input": {{"parameters": {parameters}}}, "metric": "{metric}"}}'

    def make_height_request(text):
        return make_request("tree_coverage", f'{{"min_tree_height": {text}}}')

    year_request = '{"metric": "urbanization_year"}'
    cases = {
        "malformed_json": [
            None,
            "",
            "null",
            "7",
            f"[{year_request}]",
            year_request[:-1],
            year_request + " x",
            year_request * 2,
            f"{year_request},{year_request}",
        ]
        + [
            year_request + "]",
            year_request.replace('"', "'"),
            make_height_request("NaN"),
            make_height_request("03"),
            json.dumps(year_request),
        ],
        "unknown_metric": [
            "{}",
            '{"metric": 7}',
            '{"Metric": "urbanization_year"}',
            make_request("Temperature ", "{}"),
        ],
        "bad_parameters": [
            make_request("tree_coverage", text) for text in ("null", "[]", "3", '"{}"')
        ]
        + [make_request("urbanization_year", text) for text in ("{}", "null")],
        "missing_parameter": [
            '{"metric": "tree_coverage", "input": 5}',
            make_request(
                "temperature", '{"year": 2024, "Season": "winter", "other": 1}'
            ),
        ],
        "extra_parameter": [
            make_request("urbanized_area", '{"year": 1, "scale": null}')
        ],
        "bad_value": [
            make_height_request(text)
            for text in (
                "null",
                "3.0",
                "3e0",
                '"3"',
                "true",
                "[3]",
                "1" + "0" * 25 + ".0",
            )
        ]
        + [
            make_request("urbanized_area", '{"year": 2030}'),
            make_request("temperature", '{"year": 2024, "season": "winter "}'),
        ],
        "ok": [
            f"\n {year_request}\t",
            '{"\\u006detric": "urbanization\\u005fyear", "input": []}',
        ]
        + [make_height_request(text) for text in ("-1", "0", "9" * 25, "9" * 60)]
        + [make_request("temperature", '{"season": "winter", "year": 2022}')],
    }
    actual, expected = run_validation_cases(
        requests.check_request_parameters, spark, world, cases
    )
    assert actual == expected
    with pytest.raises(DataQualityError):
        requests.check_request_parameters(spark, world.save(), strict=True)


def test_location_validation_reports_first_error(spark, world, either_parser):
    def make_request(*features, crs=MERCATOR):
        return request_document("anything", None, list(features), crs)

    def with_geometry(geometry_type, coordinates):
        return make_request(
            PLOT_FEATURE,
            {
                "id": "other",
                "geometry": {"type": geometry_type, "coordinates": coordinates},
            },
        )

    def with_second_vertex(position):
        return with_geometry("Polygon", [[[0, 0], position, [9, 9], [0, 0]]])

    cases = {
        "malformed_json": [None, json.dumps(make_request(PLOT_FEATURE))[:-5]],
        "no_collection": [
            "{}",
            request_document("x", None, {}),
            json.dumps(make_request()).replace("Collection", ""),
        ],
        "bad_crs": [
            make_request(7, crs="epsg:3857"),
            make_request(crs=None),
            make_request(crs=3857),
        ],
        "bad_id": [
            make_request(feature(7, SQUARE), PLOT_FEATURE, PLOT_FEATURE),
            make_request(feature(None, SQUARE)),
            make_request(PLOT_FEATURE, None),
            make_request("plot"),
        ],
        "duplicate_id": [make_request(PLOT_FEATURE, {"id": "plot"})],
        "not_polygonal": [
            make_request({"id": "a"}),
            make_request({"id": "a", "geometry": None}),
        ]
        + [with_geometry("Point", [1, 2]), with_geometry(None, SQUARE)],
        "bad_geometry": [
            with_geometry("Polygon", coordinates)
            for coordinates in (SQUARE, [], [[]], None, 5, json.dumps(SQUARE[0]))
        ]
        + [
            with_geometry("MultiPolygon", SQUARE[0]),
            with_geometry("Polygon", [ring(0, 0, 0, 5)]),
        ]
        + [
            with_second_vertex(position)
            for position in (
                ["9", 0],
                [9, True],
                [9],
                [9, None],
                [9, 0, "up"],
                [9, 0, [1]],
                9,
            )
        ],
        "ok": [
            make_request(),
            make_request(PLOT_FEATURE, feature("Plot", SQUARE), feature("", SQUARE)),
            with_second_vertex([9e0, 1e-30, 12.5]),
        ],
    }
    actual, expected = run_validation_cases(
        requests.check_request_locations, spark, world, cases
    )
    assert actual == expected
    with pytest.raises(DataQualityError):
        requests.check_request_locations(spark, world.save(), strict=True)


def test_zones_from_geojson_matches_source_documents(spark, data_dir, output_dir):
    validation_rows = run_reference_sql("check_request_locations", data_dir).to_pylist()
    verdicts = {row["request_id"]: row["verdict"] for row in validation_rows}
    expected = {}
    for request in pq.read_table(f"{data_dir}/metric_requests.parquet").to_pylist():
        if verdicts[request["request_id"]] == "ok":
            collection = json.loads(request["request_json"])["input"]["location"][
                "value"
            ]
            for position, source_feature in enumerate(collection["features"]):
                geometry = source_feature["geometry"]
                properties = source_feature.get("properties")
                polygons = (
                    [geometry["coordinates"]]
                    if geometry["type"] == "Polygon"
                    else geometry["coordinates"]
                )
                expected[request["request_id"], position] = (
                    source_feature["id"],
                    collection["crs"]["properties"]["name"],
                    [
                        [
                            [tuple(xy[:2]) for xy in ring_coords]
                            for ring_coords in polygon
                        ]
                        for polygon in polygons
                    ],
                    properties,
                    None if properties is None else len(properties),
                )

    zones = requests.zones_from_geojson(
        spark, data_dir, output_dir=output_dir
    ).collect()

    assert len(zones) == len(expected)
    assert {
        row[:2]: (*row[2:5], json.loads(row.props_json or "null"), row.property_count)
        for row in zones
    } == expected
    rejection_reasons = collect_as_dict(
        read_output_table(spark, output_dir, "refused_documents"),
        "request_id",
        "reason",
    )
    assert rejection_reasons == {
        request_id: reason for request_id, reason in verdicts.items() if reason != "ok"
    }


def test_properties_preserve_arbitrary_precision_numbers(spark, world, either_parser):
    properties = f'{{"huge": -1e400, "long": [{"7" * 45}, 0.{"3" * 50}], "text": "1e400 \\" 2", "tiny": 5E-400}}'
    document = json.dumps(
        request_document(
            "any", None, [feature("1e5", SQUARE, "PROPERTIES"), PLOT_FEATURE]
        )
    )
    world.request(1, document.replace('"PROPERTIES"', properties))

    first, second = sorted(requests.zones_from_geojson(spark, world.save()).collect())

    assert json.loads(first.props_json, parse_float=Decimal) == json.loads(
        properties, parse_float=Decimal
    )
    assert (first.zone_id, first.property_count, first.polygons, second.props_json) == (
        "1e5",
        4,
        SQUARE,
        None,
    )


def test_run_metric_requests_uses_per_request_parameters_and_is_idempotent(
    spark, world, output_dir
):
    world.scene(1, "2024-07-01", {(0, 0): 48000})
    world.scene(2, "2023-07-01", {(0, 0): 45000})
    world.tile(3, {(0, 0): 2.0, (1, 0): 9.0})
    world.built((0, 0), {1990: 2000.0, 2020: 5000.0})
    features = [feature("z", SQUARE), feature("a", rectangle(5000, 0, 5030, 30))]
    documents = [
        request_document("temperature", {"year": 2024, "season": "summer"}, features),
        request_document("temperature", {"year": 2023, "season": "summer"}, features),
        request_document("tree_coverage", {"min_tree_height": 2}, features),
        request_document("tree_coverage", {"min_tree_height": 3}, features),
        request_document("urbanized_area", {"year": 1990}, features),
        request_document("urbanization_year", None, features),
        request_document("temperature", {"year": 2022, "season": "summer"}, features),
        request_document("tree_coverage", {"min_tree_height": 3}, features[1:]),
        request_document("urbanized_area", {"year": 1991}, features),
        request_document("urbanized_area", {"year": 1990}, []),
    ]
    for request_id, document in enumerate(documents):
        world.request(request_id, document)
    data_dir = world.save()

    requests.run_metric_requests(spark, data_dir, output_dir=output_dir)
    result_df = requests.run_metric_requests(spark, data_dir, output_dir=output_dir)

    assert assert_matches_sql(result_df, "run_metric_requests", data_dir) == 12
    latest_dir = max(Path(output_dir, "results").iterdir())
    records = [
        json.loads(line)
        for part in sorted(latest_dir.glob("*.json"))
        for line in part.read_text().splitlines()
    ]
    assert [(record["request_id"], record["zone_id"]) for record in records] == [
        (n, zone_id) for n in range(6) for zone_id in "za"
    ]
    assert records[1] == {
        "request_id": 0,
        "zone_ord": 1,
        "zone_id": "a",
        "metric": "temperature",
        "result_column": "temperature_c",
        "unit": "degC",
        "metric_value": None,
    }
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "refused_requests"),
        "request_id",
        "outcome",
        "reason",
    ) == [
        (6, "no_imagery", "no_image_meets_the_box"),
        (7, "no_imagery", "no_image_meets_the_box"),
        (8, "rejected_parameters", "bad_value"),
    ]
