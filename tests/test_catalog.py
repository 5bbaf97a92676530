"""The stored journey as a catalog table: names in, one name out, all or nothing."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from clickpath.plans import catalog, journey_jobs
from clickpath.sources.tables import TableLocations


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def schema(spark):
    return f"journeys_{uuid.uuid4().hex}"


def test_journey_by_three_part_name(spark, odd, schema):
    inputs = catalog.enter_tables(spark, odd, "odd_tables")
    want = rows(journey_jobs.build_user_journey(spark, odd))
    for _ in range(2):
        stored = catalog.store_journey(spark, inputs, schema=schema)
        assert rows(stored) == rows(spark.table(f"spark_catalog.{schema}.user_journeys")) == want
        assert len(stored.columns) == 19


def test_missing_input_is_named_and_changes_nothing(spark, odd, schema):
    inputs = catalog.enter_tables(spark, odd, "odd_tables")
    before = rows(catalog.store_journey(spark, inputs, schema=schema))
    broken = TableLocations(**{**{n: inputs.path(n) for n in catalog.RAW_TABLES}, "link_creations": "nowhere.links"})
    with pytest.raises(AnalysisException, match="nowhere.*links"):
        catalog.store_journey(spark, broken, schema=schema)
    with pytest.raises(ValueError, match="by path"):
        catalog.store_journey(spark, TableLocations.in_folder(odd), schema=schema)
    assert rows(spark.table(f"{schema}.user_journeys")) == before


def test_replacing_switches_at_once_and_keeps_tables_of_other_columns(spark, schema):
    name = ("spark_catalog", schema, "t")
    catalog.replace_table(spark.range(3), *name)
    with pytest.raises(Exception, match="made to fail"):
        catalog.replace_table(spark.range(5).selectExpr("id + raise_error('made to fail') AS id"), *name)
    assert spark.table(f"{schema}.t").count() == 3
    reader = spark.table(f"{schema}.t")
    catalog.replace_table(spark.range(7), *name)
    assert (spark.table(f"{schema}.t").count(), reader.count()) in {(7, 3), (7, 7)}
    catalog.replace_table(spark.range(2).selectExpr("id AS other"), *name)
    assert spark.table(f"{schema}.t").columns == ["other"]
    kept = [t.name for t in spark.catalog.listTables(schema) if t.name.startswith("t_replaced_")]
    assert [spark.table(f"{schema}.{t}").count() for t in kept] == [7]
