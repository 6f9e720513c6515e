"""Column operators on hand-built rows, including odd values."""

import time

from pyspark.sql import functions as F

from changefold.functions import children as CH
from changefold.functions import lineage as L
from changefold.functions import strings as S
from changefold.functions import times as TM
from changefold.profile import ADDRESSES, MINORS, PREFERENCES


def one(spark, expr, schema=None, row=None):
    df = spark.createDataFrame([row or (1,)], schema or "x int")
    return df.select(expr.alias("v")).first()["v"]


def test_clean_string(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("\t a \n",), ("\x00b\x1f",)], "s string")
    got = [r[0] for r in df.select(S.clean_string(F.col("s"))).collect()]
    assert got == [None, None, "", "a", "b"]


def test_clean_attribute_blank_is_null(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), (" x ",)], "s string")
    assert [r[0] for r in df.select(S.clean_attribute(F.col("s"))).collect()] == [None, None, None, "x"]


def test_concat_null_text(spark):
    df = spark.createDataFrame([("a", None), (None, None), ("", "x")], "a string, b string")
    got = [r[0] for r in df.select(S.concat_null_text(F.col("a"), F.col("b"))).collect()]
    assert got == ["a,null", "null,null", ",x"]


def test_rename_embedded_keys_only_keys(spark):
    df = spark.createDataFrame([('{"poBox":"poBox 7", "addressLine1" : "addressLine1", "town":"x"}',)], "s string")
    got = df.select(S.rename_embedded_keys(F.col("s"))).first()[0]
    assert got == '{"pobox":"poBox 7", "addressline1" : "addressLine1", "town":"x"}'


def test_classify_action(spark):
    df = spark.createDataFrame([("I",), ("U",), ("D",), ("i",), (None,), (" D",), ("",)], "a string")
    got = [r[0] for r in df.select(S.classify_action(F.col("a"))).collect()]
    assert got == ["IU", "IU", "D", "X", "X", "X", "X"]


def test_change_time_rules(spark):
    rows = [("05Jan2026 11:51:02.423",), ("05JAN2026 11:51:02.4",), ("05jan2026 11:51:02",),
            ("31Feb2026 10:00:00.000",), ("soon",), (None,), ("05Jan2026 11:51:02.4234",)]
    df = spark.createDataFrame(rows, "c string")
    got = df.select(TM.is_valid_change_time(F.col("c")), TM.change_time_or_default(F.col("c"))).collect()
    assert [r[0] for r in got] == [True, True, True, False, False, True, False]
    assert got[0][1] == "2026-01-05 11:51:02.423"
    assert got[1][1] == "2026-01-05 11:51:02.400"
    assert got[5][1] == TM.UNKNOWN_CHANGE_TIME


def test_versions(spark):
    df = spark.createDataFrame([("2026-01-05 11:51:02.423",), (TM.UNKNOWN_CHANGE_TIME,)], "t string")
    assert [r[0] for r in df.select(TM.version_millis(F.col("t"))).collect()] == [1767613862423, 473389261001]


def test_signed_dates(spark):
    df = spark.createDataFrame([("05Jan2026",), ("05JAN2026",), ("32Jan2021",), ("",), (None,)], "d string")
    got = [r[0] for r in df.select(TM.normalize_signed_date(S.clean_attribute(F.col("d")))).collect()]
    assert got == ["2026-01-05 00:00:00", "2026-01-05 00:00:00", None, None, None]


def test_date_partitions(spark):
    df = spark.createDataFrame([("2014-01-17 03:33:41",), ("junk",), (None,)], "c string")
    parts = TM.date_partitions(F.col("c"))
    got = df.select(parts["created_date"], parts["created_year"], parts["created_month"]).collect()
    assert tuple(got[0]) == ("2014-01-17", "2014", "01")
    assert tuple(got[1]) == (None, None, None) and tuple(got[2]) == (None, None, None)


LIST = "l array<map<string,string>>"


def keyed(spark, rows, spec, changed="T", created=None):
    df = spark.createDataFrame([(r,) for r in rows], LIST)
    return [r[0] for r in df.select(CH.key_children(F.col("l"), spec, F.lit(changed), F.lit(created))).collect()]


def test_key_children_rules(spark):
    a = {"customerID": "1", "preferenceCategoryCode": "A", "preferenceTypeCode": "1", "preference": " x "}
    b = {"customerID": "1", "preferenceCategoryCode": "A", "preferenceTypeCode": "1", "preference": "y"}
    bad = {"customerID": "1", "preferenceCategoryCode": "", "preferenceTypeCode": "1"}
    got = keyed(spark, [[], None, [bad], [a, bad, b], [a, None]], PREFERENCES)
    assert got[0] is None and got[1] is None
    assert got[2] == {}
    assert got[3]["1.A.1"]["preference_detail"] == "y"
    assert got[4]["1.A.1"]["preference_detail"] == "x"
    entry = got[4]["1.A.1"]
    assert entry["preference_created_date"] == TM.UNKNOWN_CREATION_TIME
    assert entry["last_updated_timestamp"] == "T"
    assert entry["usage"] is None


def test_address_without_location_keeps_entry(spark):
    a = {"customerID": "1", "addressID": "7", "cityIATACode": " DXB "}
    got = keyed(spark, [[a]], ADDRESSES, created="2014-01-17 03:33:41")[0]
    assert got["1.7"]["location_details"] is None
    assert got["1.7"]["city_code"] == "DXB"
    assert got["1.7"]["addr_created_date"] == "2014-01-17 03:33:41"


def test_minor_sign_date(spark):
    m = {"customerID": "1", "parentCardNumber": "P", "minorCardNumber": "M", "signedDate": "32Jan2021", "activeStatus": "A"}
    got = keyed(spark, [[m]], MINORS)[0]["1.P.M"]
    assert got["sign_date"] is None and got["active_status"] == "A"


MAPS = "p map<string,map<string,string>>, o map<string,map<string,string>>"


def merged(spark, p, o):
    df = spark.createDataFrame([(p, o)], MAPS)
    return df.select(CH.merge_keyed_maps(F.col("p"), F.col("o"))).first()[0]


def test_merge_keyed_maps_cases(spark):
    ts = CH.ENTRY_TIME
    assert merged(spark, {"k": {ts: "10", "v": "a"}}, {"k": {ts: "10", "v": "b"}})["k"]["v"] == "a"
    assert merged(spark, {"k": {ts: "10", "v": "a"}}, {"k": {ts: "20"}}) == {"k": {ts: "20"}}
    assert merged(spark, {}, None) is None
    assert merged(spark, None, {"k": {ts: "1"}}) == {"k": {ts: "1"}}
    both = merged(spark, {"k1": {ts: "10"}}, {"k2": {ts: "5"}})
    assert set(both) == {"k1", "k2"}
    # A preferred entry without a time counts as the sentinel.
    assert merged(spark, {"k": {"v": "a"}}, {"k": {ts: "1990-01-01 00:00:00.000", "v": "b"}})["k"]["v"] == "b"


def elements(pks):
    return None if pks is None else [{"pk": p, "n": str(i)} for i, p in enumerate(pks)]


def test_upsert_and_delete_list_elements(spark):
    df = spark.createDataFrame(
        [(elements(["2", "3"]), elements(["1", "2"])), (elements(["1"]), elements(["1"])),
         (None, None), (elements([""]), elements(["", "4"])), (None, elements(["9"]))],
        "i array<map<string,string>>, e array<map<string,string>>",
    )
    up = df.select(F.transform(CH.upsert_list_elements(F.col("i"), F.col("e")), lambda x: x["pk"])).collect()
    assert [r[0] for r in up] == [["2", "3", "1"], ["1"], None, ["", "", "4"], ["9"]]
    de = df.select(F.transform(CH.delete_list_elements(F.col("i"), F.col("e")), lambda x: x["pk"])).collect()
    assert [r[0] for r in de] == [["1"], [], None, ["", "4"], ["9"]]


def test_stamp_list_elements(spark):
    df = spark.createDataFrame([([{"a": "1", "last_updated_timestamp": "old"}, None],), (None,)], LIST)
    got = df.select(CH.stamp_list_elements(F.col("l"), F.lit("new"))).collect()
    assert got[0][0][0] == {"a": "1", "last_updated_timestamp": "new"} and got[0][0][1] is None
    assert got[1][0] is None


def test_earliest_record_id_text_order(spark):
    recs = [{"first_record_uuid": "a", "first_record_timestamp": "9"}, {"first_record_uuid": "b", "first_record_timestamp": "10"},
            {"first_record_uuid": "c"}]
    df = spark.createDataFrame([(recs,), ([],), (None,)], LIST)
    assert [r[0] for r in df.select(L.earliest_record_id(F.col("l"))).collect()] == ["b", None, None]


def test_advance_lineage(spark):
    new = [{"record_uuid": "r2", "record_timestamp": " ", "first_record_uuid": "r2", "first_record_timestamp": "2", "source": "crm"}]
    old = [{"record_uuid": "r1", "record_timestamp": "1", "first_record_uuid": "", "first_record_timestamp": "1", "source": "src"}]
    df = spark.createDataFrame([(new, old), (None, old)], "n array<map<string,string>>, o array<map<string,string>>")
    got = df.select(L.advance_lineage(F.col("n"), F.col("o"))).collect()
    assert got[0][0] == {"record_uuid": "r2", "record_timestamp": "1", "first_record_uuid": "r2",
                         "first_record_timestamp": "1", "source": "src"}
    assert got[1][0] == old[0]


def test_append_and_prepend(spark):
    df = spark.createDataFrame(
        [({"a": "1"}, [{"b": "2"}]), ({}, [{"b": "2"}]), ({"a": "1"}, None), (None, [])],
        "r map<string,string>, e array<map<string,string>>",
    )
    got = [r[0] for r in df.select(L.append_source_record(F.col("r"), F.col("e"))).collect()]
    assert got == [[{"b": "2"}, {"a": "1"}], [{"b": "2"}], [{"a": "1"}], None]
    both = df.select(L.prepend_source_info(F.array(F.col("r")), F.col("e"))).first()[0]
    assert both == [{"a": "1"}, {"b": "2"}]


def test_long_child_lists_are_keyed_quickly(spark):
    element = "map('customerID', '1', 'addressID', cast(i % 40000 as string), 'cityIATACode', cast(i as string))"
    raw = F.expr(f"transform(sequence(0, 49999), i -> {element})")
    keyed = spark.range(1).select(CH.key_children(raw, ADDRESSES, F.lit("t"), F.lit("c")).alias("m"))
    start = time.monotonic()
    got = keyed.first().m
    assert time.monotonic() - start < 20
    assert len(got) == 40_000 and "39999" in got["1.39999"].values() and "40000" in got["1.0"].values()


def test_elements_may_repeat_a_name_or_be_null(spark):
    # Made-up preference elements, one with a name twice.
    texts = ['[{"usage":"x","usage":"y","k":"1"},null,{}]', "[]", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.from_json("t", "array<map<string,string>>").alias("raw"))
    got = [r[0] for r in df.select(CH.stamp_list_elements(F.col("raw"), F.lit("now"))).collect()]
    assert got == [[{"k": "1", "usage": "y", "last_updated_timestamp": "now"}, None, {"last_updated_timestamp": "now"}], [], None]


def test_attributes_of_a_child_are_looked_up_once(spark):
    # Made-up address with padded, blank and missing values.
    sent = {"customerID": "7", "addressID": "1", "cityIATACode": "\t DXB\u0001", "preferredIndicator": " \n", "locationID": "L 1"}
    df = spark.createDataFrame([([sent],)], "raw array<map<string,string>>")
    keyed = df.select(CH.key_children(F.col("raw"), ADDRESSES, F.lit("now"), F.lit("then")).alias("m"))
    entry = keyed.first()["m"]["7.1"]
    assert (entry["city_code"], entry["pref_address_flag"], entry["location_id"], entry["location_details"]) == ("DXB", None, "L 1", None)
    assert keyed._jdf.queryExecution().optimizedPlan().toString().count("[cityIATACode]") == 1
