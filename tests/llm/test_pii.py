"""Personal data by format against plain regular expressions, and by context. All data are made up."""

import re

from pyspark.sql import functions as F

from panelcast.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ \-]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "a@b.c.@d.e x@y a.b@c-d.org..", "1.2.3.4.5.6.7.8.9 300.1.1.1 001.2.3.255", "é 4111 1111 1111 1111, 4111-1111-1111-1112",
    "41111111111111111111111 4111  1111 1111 1111 1", "+1 (555) 010-9999 +49 30 +12 345678-", "1 2 3 " * 4000, "9" * 30_000,
    "x" * 30_000 + "@a.b", "1.1.1.1" * 50, "tel +1 555 0100 4111111111111111 +",
]


def keeps(kind, value):
    digits = re.sub("[^0-9]", "", value)
    doubled = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else True,
            "card": 16 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]


def test_base_spans_equal_plain_search(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS)], "doc_id long, text string")
    scanned = pii.scan(docs)
    none = spark.createDataFrame([], "kind string, context string")
    found = pii.add_contextual(scanned, pii.tokens_behind(scanned, none))
    for row in found.select("doc_id", pii.joined(F.col("spans")).alias("spans")).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.spans == ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PLAIN.items()
                                     for m in re.finditer(pattern, text) if keeps(kind, m[0]))


def test_contexts_of_seeds_reveal_other_identifiers(spark):
    rows = [f"Please reach me at user{k}@mail.example today" for k in range(12)]
    rows += ["Please reach me at handle_4711 today", "We sold 123456 units"]
    docs = spark.createDataFrame([(t,) for t in rows], "text string")
    scanned = pii.scan(docs.withColumn("copy", F.col("text")))
    patterns = pii.trusted_patterns(scanned)
    assert [tuple(r) for r in patterns.collect()] == [("email", "me at")]
    found = pii.add_contextual(scanned, pii.tokens_behind(scanned, patterns))
    masked = found.select(pii.mask("copy", "spans")).toPandas().iloc[:, 0].tolist()
    assert masked == ["Please reach me at [EMAIL] today"] * 13 + ["We sold 123456 units"]


def test_contexts_count_however_many_identifiers_others_introduce(spark):
    rows = [f"Please reach me at user{k}@mail.example today" for k in range(12)] + ["Please reach me at handle_4711 today"]
    others = spark.range(13_000).select(F.format_string("Orders go to buyer%d@shop.example only", "id").alias("text"))
    docs = spark.createDataFrame([(t,) for t in rows], "text string").union(others)
    masked = pii.mask_texts(docs).groupBy("text").count().collect()
    assert {tuple(r) for r in masked} == {("Please reach me at [EMAIL] today", 13), ("Orders go to [EMAIL] only", 13_000)}
