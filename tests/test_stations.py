"""Station directory pages built here (made-up stations)."""

from railtally.sources import stations, tables
from railtally.sources.tables import PAGE_SCHEMA

OVERRIDES = "eva string, station_name string, federal_state string, reason string"


def page(offset, total, result):
    return (offset, 10, total, None, result)


def eva(n, coords=None):
    return (n, True, ("Point", coords) if coords is not None else None)


def test_flatten_keeps_codes_and_blanks_short_coordinates(spark):
    pages = spark.createDataFrame([
        page(0, 2, [(1, "Alpha", "Nord", 2, [eva(8000001, [9.9, 53.5]), eva(8000002, [9.9])]),
                    (2, "Beta", "Sued", None, [])]),
    ], PAGE_SCHEMA)
    rows = {r.eva: r for r in stations.station_eva_map(pages).collect()}
    assert set(rows) == {"8000001", "8000002"}
    assert (rows["8000001"].longitude, rows["8000001"].latitude) == (9.9, 53.5)
    assert rows["8000002"].longitude is None and rows["8000002"].latitude is None
    (c,) = stations.page_completeness(pages).collect()
    assert c.listed_stations == 2 and c.reported_total == 2 and c.is_complete
    assert stations.stations_without_codes(pages).first()[0] == 1


def test_duplicates_and_missing_state_are_quarantined(spark):
    pages = spark.createDataFrame([
        page(0, 3, [(1, "Alpha", "Nord", 1, [eva(8000001)]), (2, "Beta", "Sued", 1, [eva(8000001)]),
                    (3, "Gamma", " ", 1, [eva(8000003)])]),
    ], PAGE_SCHEMA)
    kinds = {(r.kind, r.eva, r.station_name) for r in stations.station_map_violations(pages).collect()}
    assert kinds == {("duplicate_eva", "8000001", "Alpha"), ("duplicate_eva", "8000001", "Beta"),
                     ("missing_state", "8000003", "Gamma")}
    empty = spark.createDataFrame([], OVERRIDES)
    assert stations.station_map(pages, empty).count() == 0


def test_overrides_add_skip_reject(spark):
    pages = spark.createDataFrame([page(0, 1, [(1, "Alpha", "Nord", 1, [eva(8000001)])])],
                                  PAGE_SCHEMA)
    overrides = spark.createDataFrame([
        (" 8000009 ", "Legacy", "Nord ", "legacy station"), ("8000001", "Alpha", "Nord", "same"),
        ("8000001", "Alpha", "Sued", "other"), ("", "Blank", "Nord", "blank"),
        ("8000010", "NoState", "  ", "unknown")], OVERRIDES)
    outcomes = [(r.eva, r.outcome, r.mapping_source)
                for r in stations.override_outcomes(pages, overrides).collect()]
    assert sorted(outcomes, key=str) == sorted([
        ("8000009", "added", "manual: legacy station"), ("8000001", "same", None),
        ("8000001", "conflict", None), ("", "blank", None), ("8000010", "blank", None)], key=str)
    mapped = {r.eva: r for r in stations.station_map(pages, overrides).collect()}
    assert set(mapped) == {"8000001", "8000009"}
    assert mapped["8000009"].mapping_source == "manual: legacy station"
    assert mapped["8000009"].federal_state == "Nord"


def test_hub_codes_from_an_xml_station_list(spark, tmp_path):
    (tmp_path / "stations.xml").write_text(
        '<?xml version="1.0" encoding="UTF-8"?>\n<stations>\n'
        '<station name="M&#252;hl &amp; &lt;Tal&gt; &quot;Hbf&quot;" eva="0801"/>\n'
        '<station name="M&#252;hl &amp; &lt;Tal&gt; &quot;Hbf&quot;" eva="802"/>\n'
        '<station name="M&#252;hl &amp; &lt;Tal&gt; &quot;Hbf&quot;" eva="802"/>\n'
        '<station name=" Au" eva="5"/><station name="Au" eva="6"/><station name="au" eva="7"/>\n'
        '</stations>\n', encoding="utf-8")
    listed = tables.read_station_list_xml(spark, str(tmp_path))
    hub = 'Mühl & <Tal> "Hbf"'
    assert sorted(map(tuple, listed.collect())) == [
        (" Au", "5"), ("Au", "6"), (hub, "0801"), (hub, "802"), (hub, "802"), ("au", "7")]
    snapshots = spark.createDataFrame([(hub, "801"), (hub, "802"), ("A\x01u", "6"), (None, "9"), ("Au", None)],
                                      "station_name string, eva string")
    fact = spark.createDataFrame(
        [("802", "S", False, True), ("802", "ICE", False, True), ("802", "S", True, True), ("6", "Bus", False, False)],
        "station_key string, train_group string, is_junk boolean, is_rail_service boolean")
    assert sorted(map(tuple, stations.hub_codes(listed, snapshots, fact).collect())) == sorted([
        (hub, "0801", True, False, 0, 0), (hub, "801", False, True, 0, 0), (hub, "802", True, True, 2, 1),
        ("A\x01u", "6", True, True, 0, 0), ("Au", "6", True, False, 0, 0)])
