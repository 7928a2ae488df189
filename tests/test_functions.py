"""Column expressions: request cleansing, blank tests, folding, form trimming, lengths."""

from pyspark.sql import functions as F

from duesbook.functions.ledger import month_index, norm_enum, status_is, utc_date, valid_month
from duesbook.functions.text import cleanse_text, fold, is_blank, js_trim, strip_white, utf16_length


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("x")).first().x


def test_cleanse_trims_control_whitespace_then_escapes_once(spark):
    assert _one(spark, cleanse_text("v"), "\t\x00 O'Neil & <Co> \x0b\n") == "O&#039;Neil &amp; &lt;Co&gt;"
    assert _one(spark, cleanse_text("v"), "&amp;") == "&amp;amp;"
    assert _one(spark, cleanse_text("v"), None) is None
    assert len(_one(spark, cleanse_text("v"), "&" * 11)) == 55


def test_blank_means_null_empty_or_zero_after_trim(spark):
    for value, blank in [(None, True), ("", True), (" 0 ", True), ("\t\n", True), ("00", False), ("a", False)]:
        assert _one(spark, is_blank("v"), value) is blank, value


def test_fold_ignores_case_accents_and_trailing_spaces(spark):
    df = spark.createDataFrame([("Ana",), ("ÁNA ",), ("ana",), ("anab",)], "v string")
    assert df.select(fold("v").alias("k")).distinct().count() == 2


def test_form_trim_and_utf16_length(spark):
    assert _one(spark, js_trim("v"), "  bob 　") == "bob"
    assert _one(spark, utf16_length("v"), "ééé") == 3
    assert _one(spark, utf16_length("v"), "a\U0001F600") == 3
    assert _one(spark, strip_white("v"), " \t x y \n") == "x y"


def test_ledger_keys(spark):
    assert _one(spark, norm_enum("v"), "Paid  ") == "paid"
    assert _one(spark, status_is("paid", "v"), None) is False
    assert _one(spark, valid_month("v"), "2024-13") is False
    assert _one(spark, valid_month("v"), "2024-12") is True
    assert _one(spark, month_index("v"), "2024-01") == 2024 * 12
    ts = spark.createDataFrame([("2024-01-01 23:30:00+00:00",)], "v string").select(
        utc_date(F.to_timestamp("v")).alias("d")).first().d
    assert str(ts) == "2024-01-01"
