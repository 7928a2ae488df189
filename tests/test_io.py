"""Sinks and table creation: round trips keep NULLs and types; creation never overwrites."""

import glob
import json
import os
import tempfile

from duesbook.operators import reports as R
from duesbook.sources.files import export_json, read_json
from duesbook.sources.tables import read_table
from tests.conftest import data_root


def test_json_export_keeps_nulls_and_drops_password(spark):
    listing = R.user_directory(read_table(spark, data_root("odd"), "users"))
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "users_json")
    export_json(listing, out)
    lines = [json.loads(x) for f in glob.glob(os.path.join(out, "*.json")) for x in open(f)]
    assert len(lines) == listing.count()
    assert all("password" not in obj for obj in lines)
    assert all(set(obj) == set(listing.columns) for obj in lines)
    assert any(obj["email"] is None for obj in lines)
    back = read_json(spark, out, listing.schema)
    assert sorted(back.collect()) == sorted(listing.collect())
