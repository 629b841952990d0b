"""Column functions and small operators on rows built here, against stated examples."""

from pyspark.sql import functions as F

from lexflow.functions.hashing import md5_key, md5_mod
from lexflow.functions.dates import is_iso_datetime, parse_law_date
from lexflow.operators import keys


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_md5_key_matches_python(spark):
    import hashlib
    for s in ["LAW-TEST-001_482136", "법령_small", ""]:
        want = str(int(hashlib.md5(s.encode()).hexdigest(), 16) % 1_000_000)
        assert one(spark, md5_key(F.lit(s))) == want
    assert one(spark, md5_mod(F.lit("abc"), 12)) == int(hashlib.md5(b"abc").hexdigest(), 16) % 12


def test_law_key_example(spark):
    k = keys.law_key(F.lit("LAW-TEST-001"), F.lit(None).cast("string"),
                     F.lit("2025-01-01 00:00:00").cast("timestamp"), F.lit("e"))
    assert one(spark, k) == "615574"
    assert one(spark, keys.law_key(F.lit("L"), F.lit("1170100"), F.lit(None).cast("timestamp"), F.lit("e"))) \
        == "ministry_" + str(1170100 % 3)
    assert one(spark, keys.law_key(F.lit(""), F.lit("5"), F.lit(None).cast("timestamp"), F.lit("e"))) == "e"


def test_content_key_examples(spark):
    def k(size):
        return one(spark, keys.content_key(F.lit("LAW-TEST-001"), F.lit(size), F.lit("e")))
    assert k("10000") == "624628"
    assert k("10001") == "799742"
    assert k("50001") == "510871"
    assert k(None) == "LAW-TEST-001"
    assert k("0") == "LAW-TEST-001"


def test_article_key_examples(spark):
    for n in range(10):
        assert one(spark, keys.article_key(F.lit("ANY"), F.lit("1"), F.lit(str(n)), F.lit("e"))) == "252244"
    assert one(spark, keys.article_key(F.lit("MASTER_2025-001"), F.lit(None).cast("string"), F.lit("10"),
                                       F.lit("e"))) == "604209"
    assert one(spark, keys.article_key(F.lit(None).cast("string"), F.lit("1"), F.lit("3"), F.lit("e"))) == "e"
    assert one(spark, keys.article_key(F.lit("M"), F.lit(None).cast("string"), F.lit(None).cast("string"),
                                       F.lit("e"))) == "M"


def test_notification_key(spark):
    assert one(spark, keys.notification_key(F.lit("error"))) == "0"
    assert one(spark, keys.notification_key(F.lit("Error"))) == "1"
    assert one(spark, keys.notification_key(F.lit(None).cast("string"))) == "1"


def test_dates(spark):
    assert str(one(spark, parse_law_date(F.lit("20260131")))) == "2026-01-31"
    assert one(spark, parse_law_date(F.lit("2026-02-30"))) is None
    assert one(spark, parse_law_date(F.lit(""))) is None
    assert one(spark, is_iso_datetime(F.lit("2026-01-31T10:00:00Z")))
    assert one(spark, is_iso_datetime(F.lit("20260131 10:00")))
    assert not one(spark, is_iso_datetime(F.lit("2026-02-30")))
    assert not one(spark, is_iso_datetime(F.lit("31/01/2026")))
