"""Split, class balance, TLD encoding and input packing against DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from urlscope.plans import preparation as prep

NAMES = ["train_test_split", "class_balance_by_split", "encode_tld", "assemble_model_inputs"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, name):
    base = request.getfixturevalue(which)
    assert_same(getattr(prep, name)(spark, base), duck(base, getattr(prep, name.upper() + "_SQL")))


def test_split_ignores_partitioning(spark, sf001):
    a = prep.train_test_split(spark, sf001)
    b = prep.train_test_split(spark, sf001).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    shares = {r.split: r.n for r in a.groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert 0.75 < shares["train"] / (shares["train"] + shares["test"]) < 0.85


def test_encode_categoricals_handles_unseen(spark):
    train = spark.createDataFrame([("com",), ("com",), ("net",)], "tld string")
    test = spark.createDataFrame([("com",), ("xyz",), (None,)], "tld string")
    model = prep.encode_categoricals(train, ["tld"])
    rows = model.transform(test).select("tld", "tld_index", "tld_onehot").collect()
    idx = {r.tld: r.tld_index for r in rows}
    assert idx["com"] == 0.0 and idx["xyz"] == 2.0 and idx[None] == 2.0
    assert len({r.tld_onehot.size for r in rows}) == 1
    com = [r for r in rows if r.tld == "com"][0]
    assert com.tld_onehot[0] == 1.0


def test_csv_scan_round_trip(spark, sf0001, tmp_path):
    from urlscope.schema import RECORD_COLUMNS
    from urlscope.sources.tables import cast_by_name, csv_scan, url_records
    records = url_records(spark, sf0001)
    out = str(tmp_path / "records_csv")
    records.write.option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").csv(out)
    back = cast_by_name(csv_scan(spark, out))
    assert back.columns == records.columns
    assert dict(back.dtypes) == {n: ("timestamp_ntz" if t == "timestamp_ntz" else t) for n, t in RECORD_COLUMNS}
    # CSV cannot tell an empty title from a missing one; compare them as equal.
    cols = [F.expr(f"nullif({c}, '')").alias(c) if c == "Title" else F.col(c)
            for c in records.columns if c not in ("captured_at", "ingested_at")]
    assert back.select(cols).exceptAll(records.select(cols)).count() == 0
