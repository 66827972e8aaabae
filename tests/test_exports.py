"""Header CSV exports on the stored tables against a plain-Python reading of the same rules."""

from datetime import datetime, timezone

from roadspeed.plans import destination, exports, feed

from tests.helpers import line, messages

BLANKS = "".join(chr(c) for c in range(0x21))


def split_keep(text):
    pieces = text.split(",")
    while len(pieces) > 1 and pieces[-1] == "":
        pieces.pop()
    if pieces == [""] and "," in text:
        return []
    return pieces


def brute_force(contents):
    records, short = [], []
    for path, content in contents.items():
        if content == "":
            continue
        text = content[:-1] if content.endswith("\n") else content
        lines = [x.strip(BLANKS) for x in text.split("\n")]
        header = split_keep(lines[0])
        for no, ln in enumerate(lines[1:], start=1):
            values = split_keep(ln)
            if len(values) < len(header):
                short.append((path, no))
                continue
            vals = values[: len(header)]
            records.append((path, no, "".join(f"{h}:{v}, " for h, v in zip(header, vals))))
    return sorted(records), sorted(short)


def test_label_csv_exports(spark, small):
    contents = {r["path"]: r["content"] for r in spark.read.parquet(f"{small}/csv_exports.parquet").collect()}
    records, short = brute_force(contents)
    got = sorted((r["path"], r["line_no"], r["record"]) for r in exports.label_csv_exports(spark, small).collect())
    got_short = sorted((r["path"], r["line_no"]) for r in exports.csv_short_records(spark, small).collect())
    assert got == records
    assert got_short == short


def test_check_required_lists_null_required_values(spark, small):
    typed = {(r["path"], r["line_no"]): r for r in exports.typed_csv_readings(spark, small).collect()}
    required = {"segmentId": "segment_id", "street": "street", "direction": "direction", "fromStreet": "from_street",
                "toStreet": "to_street", "speed": "speed", "lastUpdate": "last_update"}
    expected = sorted((k[0], k[1], col) for k, r in typed.items() for col, src in required.items() if r[src] is None)
    got = sorted(tuple(r) for r in exports.check_required(spark, small).collect())
    assert got == expected


def test_schema_rows_of_stored_specs(spark, small):
    fields = destination.table_schema_from_specs(spark, small).collect()
    targets = {r["target"] for r in fields}
    assert "segment_readings" in targets and "segment_speeds" not in targets
    seg = sorted((r["position"], r["name"], r["data_type"], r["nullable"]) for r in fields if r["target"] == "segment_readings")
    assert seg[0] == (0, "segmentId", "bigint", False)
    assert [x for x in seg if x[1] == "comments"][0][3] is True
    refused = {r["target"]: r["reason"] for r in destination.refused_targets(spark, small).collect()}
    assert refused.get("segment_speeds") == "repeated_name"


def test_import_completes_refuses_and_counts_once(spark, scratch):
    # Made-up exports against a feed that knows segment 1 only.
    time = "2018-04-14 19:50:19"
    files = [
        ("b", 1, f"segment_id,speed,last_update,street\n1,5,{time}.5,\"\"\n1,6,{time}.5,later line\n2,5,{time}.0,unknown\n"),
        ("a", 2, f"speed,segment_id,last_update\n7,1,{time}.5\n8,1,{time}.6\n-2,1,{time}.0\n1,1,\nx,1,{time}.0\n-1,1,2018-04-01 00:00:00.0"),
    ]
    rows = [(path, datetime(2018, 4, 14, hour, tzinfo=timezone.utc), text) for path, hour, text in files]
    latest = feed.distinct_readings(feed.valid(messages(spark, [line(speed='"30"')]), "2018-04-15 00:00:00"))
    exports.run_import(spark.createDataFrame(rows, "path string, modified_ts timestamp, content string"), latest, f"{scratch}/table", f"{scratch}/rejects", "2018-04-15 00:00:00")
    found = spark.read.parquet(f"{scratch}/table").collect()
    # An empty street is a value; an absent one comes from the feed, as do coordinates.
    assert sorted((r["segmentId"], r["speed"], r["street"], r["direction"], r["startLatitude"], r["comments"]) for r in found) == [
        (1, 5, "", "EB", 41.79, None), (1, 8, "Main", "EB", 41.79, None)
    ]
    refused = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/rejects").collect())
    assert refused == [
        ("a", 3, "unset_speed"), ("a", 4, "short_record"), ("a", 5, "null_required:speed"), ("b", 3, "unknown_segment")
    ]
