"""Extractors on hand-written responses (all pages and payloads are made up for the tests)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cragpulse.functions import html
from cragpulse.operators import extract as ex
from cragpulse.plans.ingest import IngestInputs, ingest_batch
from cragpulse.sources import tables
from cragpulse.sources.tables import (GYMS_SCHEMA, PAYLOADS_SCHEMA, ROUTES_SCHEMA,
                                      WEATHER_OBS_SCHEMA, ZONE_LAYOUTS_SCHEMA)

RUN = 1
START = datetime(2024, 4, 2, 10, 0, 5)   # 12:00 in Berlin (summer time)
FETCH = datetime(2024, 4, 2, 10, 0, 30)

GYMS = [
    (1, "Crowd Halle", "https://crowd.example.com", "Town", "crowd_json", 50.0, 10.0),
    (2, "Pointer Halle", "https://pointer.example.com", "Town", "pointer", 50.0, 10.0),
    (3, "Bars Doppelhalle", "https://bars.example.com", "Town", "zone_bars", 50.0, 10.0),
    (4, "North Hall", "https://north.example.com", "Town", "hall_board", 50.0, 10.0),
    (5, "Count Halle", "https://count.example.com", "Town", "headcount", 50.0, 10.0),
    (6, "Frame Halle", "https://example.com/a/b", "Town", "framed", 50.0, 10.0),
    (7, "Mystery Halle", "https://mystery.example.com", "Town", "beta", 50.0, 10.0),
    (8, "Lost Halle", "https://lost.example.com", "Town", "pointer", 50.0, 10.0),
]
ROUTES = [
    (10, "pointer", 10, "Pointer", 1, "https://widget.example.net/p"),
    (11, "zone_bars", 10, "Bars", 1, "https://bars.example.org/1"),
    (12, "zone_bars", 10, "Bars", 2, "https://bars.example.org/2"),
    (13, "hall_board", 10, "North", 1, "https://board.example.org/halls"),
    (14, "headcount", 10, "Count", 1, "https://count.example.com/live"),
]
LAYOUTS = [(3, "Doppelhalle", ["innen", "außen"]), (5, None, ["occupancy"])]


def _payload(pid, method, url, status, body, fetched=FETCH, run=RUN):
    return (pid, run, START, fetched, method, url, status, body)


def _run(spark, payloads, gyms=GYMS):
    p = spark.createDataFrame(payloads, PAYLOADS_SCHEMA)
    g = spark.createDataFrame(gyms, GYMS_SCHEMA)
    r = spark.createDataFrame(ROUTES, ROUTES_SCHEMA)
    w = spark.createDataFrame([(1, RUN, START, FETCH, "Town", 1, True, 12.5, "Rain")], WEATHER_OBS_SCHEMA)
    lay = spark.createDataFrame(LAYOUTS, ZONE_LAYOUTS_SCHEMA)
    return IngestInputs(p, w, g, r, lay)


def _dispatch(spark, payloads):
    inputs = _run(spark, payloads)
    return {r["site"]: (r["zones"], r["parse_ok"], r["reason"]) for r in inputs.dispatched().collect()}


CROWD_CASES = [
    ('{"percent":"42","queue":3}', ([42.3], True)),
    ('{"level":17}', ([17.0], True)),
    ('{"queue":5}', ([0.5], True)),
    ('{"percent":42,"queue":"x"}', ([42.0], True)),
    ("{}", ([0.0], True)),
    ('{"percent":"4', ([0.0], False)),
    ('{"percent":"4.5"}', ([0.0], False)),
    ('{"percent":null,"level":"8"}', ([8.0], True)),
]
POINTER_CASES = [
    ('<div style="left: 64%" class="a pointer-image">', ([64.0], True)),
    ("<div data-x='1' class='pointer-image big' style='top:0; left: 12%'>", ([12.0], True)),
    ('<!-- <div class="pointer-image" style="left: 5%"> --><div class="pointer-image" style="left: 7%">',
     ([7.0], True)),
    ('<script>var s = \'<div class="pointer-image" style="left: 3%">\';</script>', ([0.0], False)),
    ('<div class="pointer-image-x" style="left: 9%">', ([0.0], False)),
    ('<div class="pointer-image" style="left:9%">', ([0.0], False)),
]
COUNTER_CASES = [
    (("29", "71"), ([28.0], True)),
    (("0", "0"), ([0.0], False)),
    (("1", "2", "3"), ([0.0], False)),
]
FRAME_CASES = [
    ("../f", "https://example.com/f"),
    ("f", "https://example.com/a/f"),
    ("/x/f?id=7", "https://example.com/x/f?id=7"),
    ("//frames.example.net/f", "https://frames.example.net/f"),
    ("https://other.example.org/q/../f", "https://other.example.org/f"),
]


def _case_payloads():
    """One collector run per case, so a single ingest covers every case."""
    rows, pid = [], 0

    def add(run, method, url, status, body):
        nonlocal pid
        pid += 1
        rows.append(_payload(pid, method, url, status, body, run=run))

    for i, (body, _) in enumerate(CROWD_CASES):
        add(100 + i, "POST", "https://crowd.example.com/crowd-indicator", 200, body)
    for i, (page, _) in enumerate(POINTER_CASES):
        add(200 + i, "GET", "https://widget.example.net/p", 200, page)
    for i, (spans, _) in enumerate(COUNTER_CASES):
        add(300 + i, "GET", "https://count.example.com/live",
            200, " ".join(f'<span data-value="{s}">{s}</span>' for s in spans))
    for i, (src, frame_url) in enumerate(FRAME_CASES):
        page = f'<html><!-- <iframe src="wrong"> --><iframe title="x" src="{src}"></iframe></html>'
        add(400 + i, "GET", "https://example.com/a/b", 200, page)
        add(400 + i, "GET", frame_url, 200, '<div style="left: 12%"></div>')
    return rows


@pytest.fixture(scope="module")
def cases(spark):
    inputs = _run(spark, _case_payloads())
    return {(r["site"], r["run_id"]): (r["zones"], r["parse_ok"], r["reason"])
            for r in inputs.dispatched().collect()}


@pytest.mark.parametrize("i", range(len(CROWD_CASES)))
def test_crowd_json(cases, i):
    assert cases[("Crowd Halle", 100 + i)][:2] == CROWD_CASES[i][1]


@pytest.mark.parametrize("i", range(len(POINTER_CASES)))
def test_pointer(cases, i):
    assert cases[("Pointer Halle", 200 + i)][:2] == POINTER_CASES[i][1]


@pytest.mark.parametrize("i", range(len(COUNTER_CASES)))
def test_headcount(cases, i):
    assert cases[("Count Halle", 300 + i)][:2] == COUNTER_CASES[i][1]


@pytest.mark.parametrize("i", range(len(FRAME_CASES)))
def test_framed_link_resolution(cases, i):
    assert cases[("Frame Halle", 400 + i)] == ([12.0], True, None)


def test_hall_meters_give_their_share(spark):
    from pyspark.sql import functions as F

    from cragpulse.functions.html import hall_meter

    pages = {
        '<meter class="hall-load" max="80" value="20">': 25.0, "<meter value='9' max='12' class='big hall-load'></meter>": 75.0,
        '<!-- <meter class="hall-load" max="80" value="20"> -->': None, '<meter class="hall-load" max="0" value="20">': None,
        '<meter class="hall-loads" max="8" value="2">': None, '<meter class="hall-load" value="2">': None, "": None,
        '<meter class="air" max="8" value="2"><meter class="hall-load" max="8" value="4">': 50.0,
    }
    rows = spark.createDataFrame([(p,) for p in pages], "body string").select("body", hall_meter(F.col("body")).alias("v"))
    assert dict(map(tuple, rows.collect())) == pages


def test_unknown_and_unrouted_gyms(cases):
    assert cases[("Mystery Halle", 100)] == (None, False, "unknown_scraper")
    assert cases[("Lost Halle", 100)] == (None, False, "no_route")


def test_margin_fallback_when_crowd_fails(spark):
    page = '<div class="crowd-bar" style="margin-left:37.9%"></div>'
    got = _dispatch(spark, [_payload(1, "POST", "https://crowd.example.com/crowd-indicator", 500, "err"),
                            _payload(2, "GET", "https://crowd.example.com", 200, page)])
    assert got["Crowd Halle"] == ([37.0], True, None)


def test_latest_fetch_wins_and_copies_count_once(spark):
    late = datetime(2024, 4, 2, 10, 1, 0)
    got = _dispatch(spark, [
        _payload(1, "POST", "https://crowd.example.com/crowd-indicator", 200, '{"percent":"10"}'),
        _payload(2, "POST", "https://crowd.example.com/crowd-indicator", 200, '{"percent":"20"}', late),
        _payload(2, "POST", "https://crowd.example.com/crowd-indicator", 200, '{"percent":"20"}', late),
    ])
    assert got["Crowd Halle"][0] == [20.0]


def test_zone_bars_first_width_and_void_on_failure(spark):
    ok = _dispatch(spark, [_payload(1, "GET", "https://bars.example.org/1", 200, 'style="width: 40%; height: 100%"'),
                           _payload(2, "GET", "https://bars.example.org/2", 200, "")])
    assert ok["Bars Doppelhalle"] == ([40.0, 0.0], True, None)
    void = _dispatch(spark, [_payload(1, "GET", "https://bars.example.org/1", 200, "width: 40%"),
                             _payload(2, "GET", "https://bars.example.org/2", 503, "")])
    assert void["Bars Doppelhalle"] == ([0.0], False, "failed")


def test_hall_board(spark):
    board = ('<div class="sys-hall-title">KB Talgrund</div>\n<p>Klettern: 1%</p>\n<p>Bouldern: 2%</p>'
             '<div class="sys-hall-title">KB North</div>\n<p>Klettern: 30%</p>\n<p>Bouldern: 55%</p>')
    got = _dispatch(spark, [_payload(1, "GET", "https://board.example.org/halls", 200, board)])
    assert got["North Hall"] == ([55.0, 30.0], True, None)


def test_drop_empty_keeps_partial_zeros(spark):
    rows = spark.createDataFrame(
        [("a", 1, [0.0], True), ("b", 1, [0.0, 0.0], True), ("c", 1, [0.0, 35.0], True), ("d", 1, [5.0], False)],
        "site string, run_id long, zones array<double>, parse_ok boolean")
    assert sorted(r["site"] for r in ex.drop_empty_readings(rows).collect()) == ["c"]


def test_ingest_names_zones_and_attaches_weather(spark):
    inputs = _run(spark, [_payload(1, "GET", "https://bars.example.org/1", 200, "width: 40%"),
                          _payload(2, "GET", "https://bars.example.org/2", 200, "width: 7.5%")])
    got = sorted((r["zone"], r["occupancy"], r["ts"], r["weather_temp"], r["weather_status"])
                 for r in ingest_batch(inputs).collect())
    assert got == [("außen", 7.5, datetime(2024, 4, 2, 12, 0), 12.0, "Rain"),
                   ("innen", 40.0, datetime(2024, 4, 2, 12, 0), 12.0, "Rain")]



def test_first_iframe_counts_even_without_source(spark):
    from pyspark.sql import functions as F

    from cragpulse.functions import html

    pages = [("<iframe class='x'></iframe><iframe src='/b'></iframe>", None), ("<iframe src='/a?x=1&amp;y=2'></iframe>", "/a?x=1&y=2")]
    df = spark.createDataFrame(pages, "page string, src string").select(html.iframe_src(F.col("page")), "src")
    assert all(found == wanted for found, wanted in df.collect())


def test_scan_tasks_do_not_sort_the_parsed_responses(spark):
    payloads = spark.createDataFrame([_payload(1, "GET", "https://a.example.com", 200, "left: 5%")], PAYLOADS_SCHEMA)
    gyms, routes = spark.createDataFrame([], GYMS_SCHEMA), spark.createDataFrame([], ROUTES_SCHEMA)
    parsed = ex.parsed_responses(payloads, ex.gym_endpoints(gyms, routes))
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    # The plan is printed from the result down to the scan: the pick comes after the exchange by run.
    assert plan.rindex("max_by") < plan.index("Exchange hashpartitioning(run_id")


def test_tasks_grow_with_the_responses(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 2)
    board = "https://board.example.org/halls"
    read = _run(spark, [_payload(i, "GET", board, 200, "", run=i) for i in range(60)]).read_gyms()
    shares = read.groupBy(F.spark_partition_id()).count().collect()
    assert sum(s[1] for s in shares) == 60 * len(GYMS)
    assert len(shares) == 30 and max(s[1] for s in shares) < 60


def test_pages_are_searched_once_and_only_if_they_can_hold_the_number(spark):
    bodies = ["<i style='left: 12%'>", "left: x% left: 7%", "left: soon", "no number", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    read = rows.select("i", html.first_left(F.col("body")).alias("n"))
    assert [r["n"] for r in read.orderBy("i").collect()] == [12.0, 7.0, None, None, None]
    assert "RLIKE" not in read._jdf.queryExecution().optimizedPlan().toString()
