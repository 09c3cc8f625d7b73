"""Tests for fetching and flattening API responses, using synthetic data and no network access."""

import io
import urllib.error
import urllib.request
from pathlib import Path

from tests import made_up_tables
from tests.support import assert_rows, read_csv_rows
from wellatlas import schemas
from wellatlas.jobs import downloads
from wellatlas.sources import service
from wellatlas.sources.envelopes import (
    classify_responses,
    flatten_envelope,
    parse_responses,
)
from wellatlas.sources.tables import read_responses

BASE_URL = "https://indicators.example/api"


def make_responses(table, *bodies):
    return table(
        "id int, status int, body string",
        *((i, 200, body) for i, body in enumerate(bodies)),
    )


def test_only_valid_json_object_with_value_array_is_usable(table):
    usable_bodies = [
        '{"value": []}',
        ' {"a": {"value": 1},\n"value": [1, null, "x"]}\n',
        '{"value":[{}]}',
    ]
    malformed_bodies = [
        *(
            None,
            "",
            "null",
            "<html>",
            "{}",
            '{"Value": []}',
            '[{"value": []}]',
            '{"value": null}',
        ),
        *(
            '{"value": {"Value": 1}}',
            '{"value": "[]"}',
            '{"value": [{"Value": 1}]',
            "{'value':[]}",
        ),
        *(
            '{"value": []} x',
            '{"value": []}{}',
            '{"value": []},{"value": []}',
            '{"value": []}]}',
        ),
        *(f'{{"value": [{{"Value": {number}}}]}}' for number in ("NaN", "01", "1.")),
        *(
            '{"value": [{},]}',
            '{"value": [], "other": tru}',
            '{"value": [{"Dim1": "a\nb"}]}',
        ),
    ]
    responses_df = make_responses(table, *usable_bodies, *malformed_bodies)
    expected = list(
        enumerate(
            ["usable"] * len(usable_bodies) + ["unreadable"] * len(malformed_bodies)
        )
    )
    assert_rows(parse_responses(responses_df).select("id", "outcome"), expected)
    assert_rows(classify_responses(responses_df).select("id", "outcome"), expected)


def test_json_number_literals_are_preserved(table):
    numbers = [
        "1.50",
        "1e2",
        "-0",
        "12345678.90",
        "0.00001",
        "1E+400",
        "123456789012345678901234",
    ]
    bodies = [
        f'{{"value":[{{"Value" :\n{n}, "Dim3":{n}, "DataSourceDim":{n}}}]}}'
        for n in numbers
    ]
    mixed_type_bodies = [body.replace("[", "[0, ") for body in bodies]
    records_df = flatten_envelope(
        parse_responses(make_responses(table, *bodies, *mixed_type_bodies))
    )
    assert_rows(
        records_df.select("value", "dim3", "source"), [(n, n, n) for n in numbers] * 2
    )


def test_flatten_drops_records_without_top_level_value(table):
    body = r"""{"value": [
        {"Value": ""}, {"FactValueNumeric": 1.5, "TimeDim": 2.016e3}, {"Value": null}, 5,
        {"Footnote": {"Value": "x"}, "value": "x"}, "{\"Value\": 1}", {"Value": "\"Value\":1.50,"}
    ]}"""
    records_df = flatten_envelope(parse_responses(make_responses(table, body)))
    expected = [(1, None, ""), (2, 2016, None), (7, None, '"Value":1.50,')]
    assert_rows(records_df.select("record_position", "year", "value"), expected)


def test_empty_download_preserves_previous_extract(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "out"
    row_count = downloads.extract_indicators(spark, odd_dir, str(output_dir)).count()
    previous_extract = read_csv_rows(output_dir / "extract_indicators")
    assert (
        previous_extract[0] == schemas.INDICATORS.names
        and len(previous_extract) == row_count + 1
    )

    outage_tables = {
        "api_responses": [{"response_id": 1, "codigo": "MH_6", "status": 503}]
    }
    outage_dir = made_up_tables.write(tmp_path / "outage", outage_tables)
    assert downloads.extract_indicators(spark, outage_dir, str(output_dir)).isEmpty()
    assert read_csv_rows(output_dir / "extract_indicators") == previous_extract
    failures = read_csv_rows(output_dir / "reports" / "unusable_responses")
    assert failures[1:] == [["1", "", "MH_6", "", "503", "failed"]]


def test_each_pending_page_is_requested_once(spark, odd_dir, tmp_path):
    request_log_path = str(tmp_path / "requests.txt")

    def fake_fetch(url):
        with open(request_log_path, "a") as request_log:
            request_log.write(f"{url}\n")
        if url.endswith("=0"):
            raise TimeoutError
        return (503, "busy") if url.endswith("=1") else (200, url)

    pages = downloads.pages_to_refetch(spark, odd_dir).collect()
    urls = {
        (p.page_id, p.codigo): f"{BASE_URL}/{p.codigo}?page={p.page_id}" for p in pages
    }
    assert {0, 1} < {page.page_id for page in pages}

    fetched_df = downloads.fetch_indicators_live(
        spark, odd_dir, BASE_URL, fetch=fake_fetch
    )
    failures = {0: (None, None), 1: (503, "busy")}
    expected = [
        (*page, *failures.get(page[0], (200, url))) for page, url in urls.items()
    ]
    assert_rows(fetched_df.select("page_id", "codigo", "status", "body"), expected)
    all_responses_df = read_responses(spark, odd_dir).unionByName(fetched_df)
    assert (
        all_responses_df.select("response_id").distinct().count()
        == all_responses_df.count()
    )
    assert sorted(Path(request_log_path).read_text().split()) == sorted(urls.values())


def test_rerun_fetches_only_missing_pages_and_keeps_previous_responses(spark, tmp_path):
    failed_responses = [
        {"response_id": n, "page_id": n, "codigo": "MH_6", "status": 500}
        for n in (1, 2)
    ]
    data_dir = made_up_tables.write(
        tmp_path / "in", {"api_responses": failed_responses}
    )
    valid_body = '{"value": []}'
    fetch_stubs = [
        lambda url: (200, valid_body if url.endswith("=1") else "<html>"),
        lambda url: (503, ""),
    ]
    for fetch in fetch_stubs:
        fetched_df = downloads.fetch_indicators_live(
            spark, data_dir, BASE_URL, f"{tmp_path}/out", fetch
        )
    expected = [(1, 200, valid_body), (2, 200, "<html>"), (2, 503, "")]
    assert_rows(fetched_df.select("page_id", "status", "body"), expected)
    assert (
        fetched_df.filter("response_id > 2").select("response_id").distinct().count()
        == 3
    )


def test_read_indicator_api_tolerates_partial_failure(spark, tmp_path):
    (tmp_path / "MH_6").write_text('{"value": ["é"]}', encoding="utf-8")
    responses_df = service.read_indicator_api(
        spark, tmp_path.as_uri(), ["MH_6", "MH_7"], f"{tmp_path}/log"
    )
    expected = [("MH_6", 200, '{"value": ["é"]}'), ("MH_7", None, None)]
    assert_rows(responses_df.select("codigo", "status", "body"), expected)


def test_http_fetch_returns_status_and_body_on_http_error(monkeypatch):
    def fake_urlopen(url, timeout):
        assert timeout == 5
        raise urllib.error.HTTPError(
            url, 404, "Not Found", {}, io.BytesIO(b"no such code")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert service.http_fetch(timeout_seconds=5)(BASE_URL) == (404, "no such code")
