"""Sales days are UTC days in every session time zone."""

import datetime as dt


def test_run_times_are_read_and_written_in_utc(spark):
    from pyspark.sql import functions as F

    from panelcast.operators.registry import run_label, run_labels

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            label = run_label(F.lit("demand"), F.lit(3), F.timestamp_seconds(F.lit(1_500_000_000)))
            rows = run_labels(spark.range(1).select("id", label.alias("project_name")))
            assert rows.select("segment", F.unix_timestamp("run_time")).first()[:] == (3, 1_500_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
