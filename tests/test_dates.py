from worksite.functions.dates import is_invalid_date, is_padded_date, parse_date


def test_strict_parsing(spark):
    # made-up date texts covering every case the loaders meet
    texts = ["2024-06-01", "2024-6-1", "2024-02-29", "2023-02-29", "2024-02-30",
             "2024-13-01", "2024-04-31", " 2024-01-01", "2024-01-01 ", "12024-01-01",
             "2024-1-011", "2024/01/01", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_date("t").alias("d"), is_invalid_date("t").alias("bad"),
                     is_padded_date("t").alias("padded")).collect()
    got = {r.t: (r.d.isoformat() if r.d else None, r.bad, r.padded) for r in rows}
    assert got["2024-06-01"] == ("2024-06-01", False, True)
    assert got["2024-6-1"] == ("2024-06-01", False, False)
    assert got["2024-02-29"][0] == "2024-02-29"
    for t in ["2023-02-29", "2024-02-30", "2024-13-01", "2024-04-31", " 2024-01-01",
              "2024-01-01 ", "12024-01-01", "2024-1-011", "2024/01/01", ""]:
        assert got[t] == (None, True, False), t
    assert got[None] == (None, False, None) or got[None][:2] == (None, False)


def test_utc_date_ignores_session_zone(spark):
    from pyspark.sql import functions as F
    from worksite.functions.dates import utc_date
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Helsinki")
    try:
        df = spark.createDataFrame([("2024-06-30T22:30:00Z",)], "s string").select(
            F.to_timestamp("s", "yyyy-MM-dd'T'HH:mm:ssX").alias("t"))
        assert str(df.select(utc_date("t").alias("d")).first().d) == "2024-06-30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
