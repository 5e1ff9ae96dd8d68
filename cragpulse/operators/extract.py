"""Extraction jobs: vendor responses to zone occupancy values per gym and run.

The plan reads every landed response once:

1. ``endpoints`` lists every URL that a catalogue gym reads, with the gyms
   that read it. It is a catalogue-sized table joined to the responses right
   where they are scanned, so each body is parsed by the readers its URL needs
   and dropped there; bodies are never shuffled.
2. ``parsed_responses`` keeps, per run, method and URL, the parsed fields of
   the fetch with the latest ``fetched_at`` (ties: larger ``payload_id``);
   re-delivered copies are identical, so they collapse in the same aggregation.
3. ``gym_values`` hands each response to the gyms that read it and gathers the
   values of each gym and run in one aggregation, whatever the extractor.
4. ``read_gyms`` matches them with the work list of every gym and run.
   Failures give ``zones = [0]`` and ``parse_ok = false``.

Further extractors are passed in as ``AddedExtractor`` and run like the others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cragpulse.functions import html
from cragpulse.functions import numbers
from cragpulse.sources.tables import tasks_for

CROWD_SUFFIX = "/crowd-indicator"
ROUTED_SCRAPERS = ("pointer", "zone_bars", "hall_board", "headcount")
KNOWN_SCRAPERS = ("crowd_json", "pointer", "zone_bars", "hall_board", "headcount", "framed")


@dataclass(frozen=True)
class AddedExtractor:
    """An extractor for gyms whose catalogue row names it in ``scraper``.

    ``read`` turns a response body into an array of zone values, null when the
    body can't be read. The response is that of ``method`` for the gym's home
    page followed by ``path``, or, when ``routed``, those of the endpoints of
    the gym's route, whose values are joined in zone order.
    """

    name: str
    read: Callable[[Column], Column]
    method: str = "GET"
    path: str = ""
    routed: bool = False

    def __post_init__(self):
        if self.name in KNOWN_SCRAPERS:
            raise ValueError(f"extractor {self.name!r} exists already")


def _check_names(added: Sequence[AddedExtractor]) -> None:
    names = [a.name for a in added]
    if len(set(names)) < len(names):
        raise ValueError(f"extractor names must differ, got {names}")


def route_sites(gyms: DataFrame, routes: DataFrame) -> DataFrame:
    """Per gym, the rows of the first matching route of its scraper.

    A route matches when its fragment occurs in the gym name (case-sensitive);
    the smallest priority wins and a multi-zone route gives one row per zone.
    """
    g = gyms.select(F.col("gym_name").alias("site"), F.col("scraper").alias("g_scraper"))
    r = routes.select("route_id", "scraper", "priority", "fragment", "zone_pos", "endpoint_url")
    cand = g.join(
        r,
        (g["g_scraper"] == r["scraper"]) & F.contains(g["site"], r["fragment"]),
    )
    best = F.min("priority").over(Window.partitionBy("site"))
    return cand.withColumn("_best", best).filter(F.col("priority") == F.col("_best")).select(
        "site", "scraper", "route_id", "priority", "zone_pos", "endpoint_url"
    )


def gym_endpoints(gyms: DataFrame, routes: DataFrame, added: Sequence[AddedExtractor] = ()) -> DataFrame:
    """(site, role, zone_pos, method, url) for every response that a catalogue gym reads.

    The role says how the body is read: ``crowd`` and its fallback ``home`` for
    crowd_json gyms, else the name of the gym's extractor.
    """
    _check_names(added)
    routed = [*ROUTED_SCRAPERS, *[a.name for a in added if a.routed]]

    def endpoint(role: str, method: str, url: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), F.lit(0).alias("zone_pos"),
                        F.lit(method).alias("method"), url.alias("url"))

    scraper = F.col("scraper")
    own = F.when(scraper == "crowd_json", F.array(
        endpoint("crowd", "POST", F.concat("url", F.lit(CROWD_SUFFIX))), endpoint("home", "GET", F.col("url"))))
    own = own.when(scraper == "framed", F.array(endpoint("framed", "GET", F.col("url"))))
    for a in added:
        if not a.routed:
            own = own.when(scraper == a.name, F.array(
                endpoint(a.name, a.method, F.concat("url", F.lit(a.path)))))
    direct = gyms.select(F.col("gym_name").alias("site"), F.inline(own))
    method = F.lit("GET")
    for a in added:
        method = F.when(F.col("scraper") == a.name, a.method).otherwise(method)
    by_route = route_sites(gyms.filter(scraper.isin(routed)), routes).select(
        "site", F.col("scraper").alias("role"), "zone_pos", method.alias("method"),
        F.col("endpoint_url").alias("url"))
    return direct.unionByName(by_route)


def _crowd_value(body: Column) -> Column:
    """Value of a crowd JSON object; null when it or its level can't be read. An unreadable queue adds nothing."""
    m = F.from_json(body, "map<string,string>")
    level_text = F.coalesce(m["percent"], m["level"])
    level = numbers.parse_integer(level_text)
    queue = numbers.parse_integer(m["queue"])
    ok = m.isNotNull() & (level_text.isNull() | level.isNotNull())
    value = F.coalesce(level, F.lit(0)).cast("double") + F.when(queue > 0, queue / 10.0).otherwise(0.0)
    return F.when(ok, value)


def _counter_value(body: Column) -> Column:
    """Truncated visitors / (free + visitors) * 100 from exactly two counter spans."""
    spans = html.counter_values(body)
    visitors = F.get(spans, 0).try_cast("double")
    free = F.get(spans, 1).try_cast("double")
    ratio = F.try_divide(visitors, free + visitors) * 100.0
    usable = (F.size(spans) == 2) & visitors.isNotNull() & free.isNotNull() & ((free + visitors) != 0)
    return F.when(usable, F.floor(ratio) + F.lit(0.0)).cast("double")


def _one(value: Column) -> Column:
    """A value as the only zone; null stays null."""
    return F.when(value.isNotNull(), F.array(value))


def parse_payloads(payloads: DataFrame, endpoints: DataFrame, added: Sequence[AddedExtractor] = ()) -> DataFrame:
    """Every landed response with its readers and the fields they need; no body.

    ``values`` has one field per role, an array of zone values or null. The
    endpoint table is a small dimension that Spark broadcasts by its size, so
    parsing runs map-side. Readers that build on each other run in successive
    projections, so an intermediate (the page without comments, a tag, a
    link) is computed once per response rather than once per use.
    """
    readers = endpoints.groupBy("method", "url").agg(
        F.collect_list(F.struct("site", "role", "zone_pos")).alias("readers"))
    tagged = payloads.filter("run_id is not null and url is not null").join(readers, ["method", "url"], "left")
    roles = F.col("readers.role")

    def has(role: str) -> Column:
        return F.array_contains(roles, role) & (F.col("status_code") == 200)

    keep = ["run_id", "method", "url", "status_code", "fetched_at", "payload_id", "readers"]
    body = F.col("body")
    with_markup = tagged.select(
        *keep, "body",
        F.when(has("pointer") | has("framed"), html.visible_markup(body)).alias("_visible"),
    )
    visible = F.col("_visible")
    read = with_markup.select(
        *keep,
        F.when((F.col("method") == "GET") & (F.col("status_code") == 200), html.first_left(body)).alias("frame_left"),
        F.when(has("hall_board"), html.board_halls(body)).alias("halls"),
        F.when(has("pointer"), html.pointer_tag(visible)).alias("_tag"),
        F.when(has("framed"), html.iframe_src(visible)).alias("_ref"),
        F.when(has("crowd"), _one(_crowd_value(body))).alias("_crowd"),
        F.when(has("home"), _one(F.floor(html.margin_left(body)).cast("double"))).alias("_home"),
        F.when(has("zone_bars"), F.array(F.coalesce(html.first_width(body), F.lit(0.0)))).alias("_zone_bars"),
        F.when(has("headcount"), _one(_counter_value(body))).alias("_headcount"),
        *[F.when(has(a.name), a.read(body)).cast("array<double>").alias(f"_added_{i}") for i, a in enumerate(added)],
    ).withColumn("_style", html.style_attribute(F.col("_tag")))
    return read.select(
        *keep, "frame_left", "halls",
        F.when(F.col("_ref").isNotNull(), html.resolve_url(F.col("url"), F.col("_ref"))).alias("frame_url"),
        F.struct(
            F.col("_crowd").alias("crowd"), F.col("_home").alias("home"),
            _one(html.first_left(F.col("_style"))).alias("pointer"),
            F.col("_zone_bars").alias("zone_bars"), F.col("_headcount").alias("headcount"),
            *[F.col(f"_added_{i}").alias(a.name) for i, a in enumerate(added)],
        ).alias("values"),
    )


def parsed_responses(payloads: DataFrame, endpoints: DataFrame, added: Sequence[AddedExtractor] = (),
                     tasks: int | None = None) -> DataFrame:
    """Per run, method and URL: the parsed fields of the response the run uses.

    Parsing happens before the pick of the latest fetch, so only the small
    parsed fields are shuffled; response bodies never leave their scan task.
    The fields are dealt out by run first: the pick sorts them, and a scan task
    may hold any number of responses, but a run has few. ``tasks`` says into how
    many parts; by default their number grows with that of the responses.
    Every 200 GET response also gets ``frame_left`` (first ``left: N%``), so
    a framed document can be read wherever its resolved URL points.
    """
    fields = ["status_code", "readers", "frame_left", "halls", "frame_url", "values"]
    tasks = tasks or tasks_for(payloads)
    picked = parse_payloads(payloads, endpoints, added).repartition(tasks, "run_id").groupBy("run_id", "method", "url").agg(
        F.max_by(F.struct(*fields), F.struct("fetched_at", "payload_id")).alias("response"))
    return picked.select("run_id", "method", "url", *[F.col(f"response.{c}").alias(c) for c in fields])


def gym_values(parsed: DataFrame, tasks: int, added: Sequence[AddedExtractor] = ()) -> DataFrame:
    """Per gym and run, what its responses say.

    ``crowd_answered``: the crowd endpoint had status 200. ``parts``: readable
    responses in zone order. ``home``: the crowd fallback. A framed gym's value
    comes from the document that its page frames, read in the same run.
    """
    read = parsed.select("run_id", "status_code", "halls", "frame_url", "values", F.inline("readers"))
    role = F.col("role")
    hall = F.get(F.filter("halls", lambda h: F.contains(F.col("site"), h["title"])), 0)
    value = F.when(role == "hall_board", F.when(hall.isNotNull(), F.array(hall["bouldern"], hall["klettern"])))
    for name in ("crowd", "pointer", "zone_bars", "headcount", *[a.name for a in added]):
        value = value.when(role == name, F.col("values").getField(name))
    gathered = read.select("*", value.alias("value")).groupBy("site", "run_id").agg(
        F.coalesce(F.bool_or((role == "crowd") & (F.col("status_code") == 200)), F.lit(False)).alias("crowd_answered"),
        F.array_sort(F.collect_list(F.when(F.col("value").isNotNull(), F.struct("zone_pos", "value")))).alias("parts"),
        F.max(F.when(role == "home", F.col("values.home"))).alias("home"),
        F.max(F.when(role == "framed", F.col("frame_url"))).alias("frame_url"),
    )
    # Only a 200 GET response has this field, so a run has one row per URL here.
    frames = parsed.filter(F.col("frame_left").isNotNull()).select(
        F.col("run_id").alias("_run"), F.col("url").alias("_url"), "frame_left")
    framed = gathered.repartition(tasks, "run_id", "frame_url").join(
        frames.repartition(tasks, "_run", "_url"),
        (F.col("run_id") == F.col("_run")) & (F.col("frame_url") == F.col("_url")), "left")
    return framed.drop("_run", "_url", "frame_url")


def gym_runs(runs: DataFrame, gyms: DataFrame, tasks: int | None = None) -> DataFrame:
    """The work list: every catalogue gym in every collector run.

    Runs are dealt out into a fixed number of partitions first, so the pairs
    are made in many tasks however small the list of runs is. They go by a hash
    of the id: Spark would drop a second partitioning by the id itself.
    """
    parts = tasks or int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartition(parts, F.xxhash64("run_id")).crossJoin(gyms.withColumnRenamed("gym_name", "site"))


def read_gyms(runs: DataFrame, gyms: DataFrame, endpoints: DataFrame, parsed: DataFrame, tasks: int,
              added: Sequence[AddedExtractor] = ()) -> DataFrame:
    """Every gym and run with ``zones``, ``parse_ok`` and ``reason``.

    Both sides of each join are dealt out to ``tasks`` tasks by name: left to
    itself, Spark would merge them by their size on the wire, which says little
    about the memory that such repetitive rows take once they are sorted.
    Columns of ``runs`` and ``gyms`` stay. ``fallback`` marks crowd_json gyms
    read from their home page because the crowd endpoint failed.
    """
    known = [*KNOWN_SCRAPERS, *[a.name for a in added]]
    expected = endpoints.filter(F.col("role") != "home").groupBy(F.col("site").alias("gym_name")).agg(
        F.count(F.lit(1)).alias("n_endpoints"))
    work = gym_runs(runs, gyms.join(expected, "gym_name", "left"), tasks)
    joined = work.repartition(tasks, "site", "run_id").join(
        gym_values(parsed, tasks, added).repartition(tasks, "site", "run_id"), ["site", "run_id"], "left")
    crowd = F.col("scraper") == "crowd_json"
    answered = F.coalesce("crowd_answered", F.lit(False))
    whole = F.when(F.size("parts") == F.col("n_endpoints"), F.flatten(F.transform("parts", lambda p: p["value"])))
    zones = (
        F.when(crowd & ~answered, F.col("home"))
        .when(F.col("scraper") == "framed", _one(F.col("frame_left")))
        .otherwise(whole)
    )
    skipped = F.when(~F.col("scraper").isin(known), "unknown_scraper").when(
        F.col("n_endpoints").isNull(), "no_route")
    kept = [*runs.columns, *[c for c in gyms.columns if c != "gym_name"]]
    return joined.select("site", *kept, (crowd & ~answered).alias("fallback"), zones.alias("_zones"),
                         skipped.alias("_skipped")).select(
        "site", *kept, "fallback",
        F.when(F.col("_skipped").isNull(), F.coalesce("_zones", F.array(F.lit(0.0)))).alias("zones"),
        (F.col("_skipped").isNull() & F.col("_zones").isNotNull()).alias("parse_ok"),
        F.coalesce("_skipped", F.when(F.col("_zones").isNull(), "failed")).alias("reason"),
    )


def dispatch_extractors(read: DataFrame) -> DataFrame:
    """Every (gym, run) with the result of the extractor its catalogue row names."""
    return read.select("site", "run_id", "scraper", "zones", "parse_ok", "reason")


def _results_of(read: DataFrame, scraper: str) -> DataFrame:
    return read.filter((F.col("scraper") == scraper) & ~F.col("reason").eqNullSafe("no_route"))


_RESULT = ["site", "run_id", "zones", "parse_ok"]


def extract_crowd_json(read: DataFrame) -> DataFrame:
    """Crowd JSON of crowd_json gyms whose crowd response has status 200."""
    return _results_of(read, "crowd_json").filter(~F.col("fallback")).select(*_RESULT)


def extract_margin_percent(read: DataFrame) -> DataFrame:
    """Home-page fallback for crowd_json gyms whose crowd response failed."""
    return _results_of(read, "crowd_json").filter("fallback").select(*_RESULT)


def extract_pointer_percent(read: DataFrame) -> DataFrame:
    """Pointer position of routed pointer gyms."""
    return _results_of(read, "pointer").select(*_RESULT)


def extract_zone_bars(read: DataFrame) -> DataFrame:
    """One bar width per route endpoint of routed zone_bars gyms, in zone order."""
    return _results_of(read, "zone_bars").select(*_RESULT)


def extract_hall_board(read: DataFrame) -> DataFrame:
    """The gym's hall on the shared board: [bouldern, klettern]."""
    return _results_of(read, "hall_board").select(*_RESULT)


def extract_headcount_ratio(read: DataFrame) -> DataFrame:
    """Visitor share from the two counter spans of routed headcount gyms."""
    return _results_of(read, "headcount").select(*_RESULT)


def extract_framed_percent(read: DataFrame) -> DataFrame:
    """Pointer position inside the document framed by a framed gym's page."""
    return _results_of(read, "framed").select(*_RESULT)


def has_reading() -> Column:
    """Whether a gym was read and at least one zone value differs from 0."""
    return F.col("parse_ok") & F.exists("zones", lambda z: z.isNull() | (z != 0))


def drop_empty_readings(dispatched: DataFrame) -> DataFrame:
    """Readable rows with at least one zone value other than 0."""
    return dispatched.filter(has_reading()).select("site", "run_id", "zones")
