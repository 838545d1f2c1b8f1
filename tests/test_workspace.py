"""Published tables are found and replaced by later sessions."""

import pytest
from pyspark.sql import functions as F

from shelfcast.plans.workspace import RetailWorkspace


def test_a_later_session_finds_and_replaces_tables(spark, tmp_path):
    first, later = RetailWorkspace(spark, str(tmp_path)), RetailWorkspace(spark.newSession(), str(tmp_path))
    assert first.stored("numbers") is None
    first.publish(spark.range(3), "numbers")
    assert later.stored("numbers").count() == 3
    later.publish(later.stored("numbers").filter("id > 0"), "numbers")
    assert first.stored("numbers").count() == 2
    assert RetailWorkspace(spark, str(tmp_path / "other")).stored("numbers") is None


def test_a_release_replaces_all_relations_or_none(spark, tmp_path):
    first, later = RetailWorkspace(spark, str(tmp_path)), RetailWorkspace(spark.newSession(), str(tmp_path))
    assert later.attach() is None
    first.release({"small": ("table", spark.range(2)), "large": ("view", spark.range(5))})
    failing = spark.range(1).select(F.raise_error(F.lit("made to fail for the test")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        first.release({"small": ("table", spark.range(9)), "large": ("view", failing)})
    assert {tuple(r) for r in later.attach().collect()} == {("small", "table"), ("large", "view")}
    assert later.spark.table("small").count() == 2 and later.spark.table("large").count() == 5
