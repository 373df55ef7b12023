from walletflow.llm.fixity import audit

SCHEMA = "file string, offset bigint, record binary, node int, range int, digest string"


def test_only_damaged_records_are_reported(spark):
    rows = [(f"f{i % 3}", 700 * i, b"record %d" % i, 1, 1, "d") for i in range(3000)]
    rows += [("empty", 0, b"", 1, 1, "d"), ("null", 0, None, 1, 1, "d"), (None, 1, b"x", 1, 1, "d")]
    copy = dict(enumerate(rows))
    copy[5] = (*rows[5][:2], b"record 5 damaged for the test", *rows[5][3:])
    copy[3000] = ("empty", 0, None, 1, 1, "d")
    del copy[2998]
    copy["new"] = ("f0", 10**9, b"more", 1, 1, "d")
    one, two = (spark.createDataFrame(list(r), SCHEMA) for r in (rows, copy.values()))
    found = {(r["file"], r["offset"], r["fault"]) for r in audit(one, two).collect()}
    assert found == {
        ("f2", 3500, "altered"),
        ("empty", 0, "altered"),
        ("f1", 2998 * 700, "missing"),
        ("f0", 10**9, "extra"),
    }
    assert audit(one, one).count() == 0
    assert audit(one.limit(0), one.limit(0)).count() == 0
    assert audit(one, one.limit(0)).where("fault = 'missing'").count() == 3002
