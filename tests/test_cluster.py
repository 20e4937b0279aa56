"""Jobs that publish tables, in a cluster session that sets no more than Spark's own warehouse folder, a shared mount."""

import pytest
from strata.settings import WAREHOUSE_CONF, warehouse_dir


@pytest.fixture
def cluster(spark, monkeypatch):
    monkeypatch.setattr("strata.settings.is_local", lambda spark: False)
    configured = spark.conf.get(WAREHOUSE_CONF)
    spark.conf.unset(WAREHOUSE_CONF)
    yield spark
    spark.conf.set(WAREHOUSE_CONF, configured)


def test_tables_go_below_the_warehouse_folder_of_the_session(cluster):
    assert warehouse_dir(cluster) == f"{cluster.conf.get('spark.sql.warehouse.dir')}/strata"
