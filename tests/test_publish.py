"""Publishing: readers see complete versions only, and a withheld build changes nothing for them."""

import pytest

from railtally.plans import build
from railtally.plans.model import TimetableModel
from railtally.plans.publish import Releases


def test_versions(spark, tmp_path):
    releases = Releases(spark, f"{tmp_path}/releases")
    assert releases.current() is None
    with pytest.raises(LookupError):
        releases.read("mart")
    one, two, withheld = (releases.write({"mart": spark.range(n), "run_status": spark.range(1)}) for n in (1, 2, 3))
    assert releases.current() is None
    assert releases.switch(one) == 1 and releases.switch(two) == 2
    assert (releases.read("mart").count(), releases.read("mart", version=1).count()) == (2, 1)
    again = Releases(spark, releases.folder)  # a later build finds what was published
    assert again.current() == 2 and again.switch(withheld) == 3 and releases.read("mart").count() == 3


def test_only_a_build_without_errors_replaces_the_release(spark, tmp_path, data_root):
    releases = Releases(spark, f"{tmp_path}/releases")
    m = build.written_model(TimetableModel(spark, f"{data_root}/sf0.001"), f"{tmp_path}/good")
    known = m.fact.join(m.station_map.select("eva"), m.fact["station_key"] == m.station_map["eva"], "left_semi")
    whole = m.fact.groupBy("service_month").count().where("count > 100").select("service_month")
    good = build._WrittenModel(m, fact=known.join(whole, "service_month", "left_semi").select(*m.fact.columns).cache(),
                               trip_stops=m.trip_stops, station_map=m.station_map)
    checks = {name: findings for name, _, findings, _ in build.release_attempt(good, releases)}
    assert sum(n for name, n in checks.items() if name not in ("dq_unmapped", "dq_type_map")) == 0, checks
    assert releases.current() == 1
    rows = {name: releases.read(name).count() for name in build.PUBLISHED_MARTS}
    assert {r.mart: r.row_count for r in releases.read("run_status").collect()} == rows and all(rows.values())
    bad = build.release_attempt(m, releases)  # has stops at stations that the map lacks
    assert any(name == "dq_relationships" and n and not published for name, _, n, published in bad)
    assert releases.current() == 1 and {name: releases.read(name).count() for name in rows} == rows


def test_a_wider_station_map_keeps_the_marts_that_need_none(spark, tmp_path, data_root):
    releases = Releases(spark, f"{tmp_path}/releases")
    m = build.written_model(TimetableModel(spark, f"{data_root}/sf0.001"), f"{tmp_path}/tables")
    build.release_attempt(m, releases)
    wider = build.with_candidates(m, f"{tmp_path}/station_map")
    for name, mart in (("month_coverage", "agg_month_coverage"), ("delay_sources", "agg_delay_sources"),
                       ("delay_along_route", "agg_delay_along_route")):
        files = getattr(wider, name).inputFiles()
        assert files and all("/releases/versions/" in file and f"/{mart}/" in file for file in files)
