"""CSV in and out: scoring-row exports and prediction responses stored as CSV text.

Exports are written with a header, no index column and no trimming, so keys
such as ``007`` or ``' A_1'`` survive a round trip when read back with the
schema. Prediction responses arrive as whole CSV bodies in a table column;
they are split into lines and parsed with Spark's own CSV parser
(``from_csv``), one output row per data line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options that keep text byte for byte and write nulls as empty fields.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema (no inference)."""
    opts = dict(CSV_OPTIONS)
    # An unquoted empty field is null and a quoted one ("") the empty string:
    # the parser reports the first as the null marker, the second as emptyValue.
    opts["nullValue"] = "\u0000"
    opts["emptyValue"] = ""
    return spark.read.schema(schema).options(**opts).option("mode", "FAILFAST").csv(path)


PREDICTION_COLUMNS = ("SKU", "Date", "Qty_PREDICTION")

PARSED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("deployment_ref", T.StringType()),
    T.StructField("SKU", T.StringType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Qty_PREDICTION", T.DoubleType()),
])

_FIELDS = "f0 STRING, f1 STRING, f2 STRING, f3 STRING"
_PARSE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000"}


def _lines(body):
    """Non-blank lines of a body, without a byte-order mark or carriage returns."""
    text = F.regexp_replace(body, "^﻿", "")
    lines = F.transform(F.split(text, "\n"), lambda line: F.regexp_replace(line, "\r$", ""))
    return F.filter(lines, lambda line: F.trim(line) != "")


def _parse_lines(files: DataFrame) -> DataFrame:
    """One row per data line with its raw fields and the header's column positions."""
    with_lines = files.select("file_id", "deployment_ref", _lines(F.col("body")).alias("_lines"))
    header = F.from_csv(F.get(F.col("_lines"), 0), _FIELDS, _PARSE)
    names = F.array(header["f0"], header["f1"], header["f2"])
    positioned = with_lines.select(
        "file_id", "deployment_ref",
        *[F.array_position(names, F.lit(c)).alias(f"_pos_{i}") for i, c in enumerate(PREDICTION_COLUMNS)],
        F.posexplode(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0)))).alias("_line_no", "_line"),
    )
    fields = F.from_csv(F.col("_line"), _FIELDS, _PARSE)
    # Field count from the raw line (commas inside quotes do not separate fields):
    # the parser reports an empty last field as missing, which must not be confused
    # with a line that has too few fields.
    n_fields = F.size(F.split(F.regexp_replace(F.col("_line"), '"[^"]*"', "q"), ",", -1))
    return positioned.withColumn("_f", fields).withColumn("_n_fields", n_fields)


def _typed(lines: DataFrame) -> DataFrame:
    values = F.array(F.col("_f.f0"), F.col("_f.f1"), F.col("_f.f2"))

    def field(i: int):
        return F.when(F.col(f"_pos_{i}") > 0, F.element_at(values, F.col(f"_pos_{i}").cast("int")))

    qty_text = field(2)
    qty = F.when(qty_text.isNull() | (qty_text == "") | (qty_text == "NaN"), F.lit(None).cast("double")) \
        .otherwise(qty_text.try_cast("double"))
    qty_ok = qty.isNotNull() | qty_text.isNull() | (qty_text == "") | (qty_text == "NaN")
    header_ok = (F.col("_pos_0") > 0) & (F.col("_pos_1") > 0) & (F.col("_pos_2") > 0)
    shape_ok = F.col("_f").isNotNull() & (F.col("_n_fields") == 3)
    sku, date = field(0), field(1).try_cast("date")
    ok = header_ok & shape_ok & sku.isNotNull() & (sku != "") & date.isNotNull() & qty_ok
    return lines.select("file_id", "deployment_ref", "_line_no", "_line", sku.alias("SKU"),
                        date.alias("Date"), F.nanvl(qty, F.lit(None).cast("double")).alias("Qty_PREDICTION"),
                        ok.alias("_ok"))


def parse_numbered_lines(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As :func:`parse_prediction_files`, with each row's ``line_no``; also for streams."""
    typed = _typed(_parse_lines(files)).withColumn("line_no", F.col("_line_no") + 2)
    return (typed.filter("_ok").select(*PARSED_SCHEMA.fieldNames(), "line_no"),
            typed.filter(~F.col("_ok")).select("file_id", "line_no", F.col("_line").alias("line")))


def parse_prediction_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split CSV bodies into typed prediction rows and quarantined lines.

    Returns ``(rows, quarantine)``. ``rows`` has one row per parsed data line
    (a body delivered under two file ids gives two sets of rows); empty and
    ``NaN`` predictions are null. ``quarantine`` lists lines that do not parse
    (wrong field count, missing header column, bad date or number) with their
    file id, line number and text.
    """
    rows, bad = parse_numbered_lines(files)
    return rows.drop("line_no"), bad


def latest_predictions(rows: DataFrame) -> DataFrame:
    """One prediction per (SKU, Date): the one from the highest file id."""
    best = F.max_by(F.struct("Qty_PREDICTION", "deployment_ref", "file_id"), F.col("file_id"))
    return rows.groupBy("SKU", "Date").agg(best.alias("_b")).select("SKU", "Date", "_b.*")
