"""Defaults, generic inserts, audit appends and nested cleansing."""

import datetime as dt
from pyspark.sql import types as T

from duesbook.functions.text import cleanse_nested

NOW = dt.datetime(2026, 1, 1, 12, 0, 0)


def test_cleanse_nested_values_not_keys(spark):
    # Made-up request fields for the test.
    schema = T.StructType([
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("who", T.StructType([T.StructField("name", T.StringType())]))])
    df = spark.createDataFrame([([" <a> ", None], {" k&": " v&"}, {"name": " O'Neil & <Co> "})], schema)
    out = df.select(*[cleanse_nested(f.name, f.dataType).alias(f.name) for f in schema.fields]).first()
    assert out.tags == ["&lt;a&gt;", None]
    assert out.attrs == {" k&": "v&amp;"}
    assert out.who.name == "O&#039;Neil &amp; &lt;Co&gt;"
