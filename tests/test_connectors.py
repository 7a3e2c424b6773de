"""Connector option building and message coding (live systems are not part
of the test environment)."""

import pytest
from helpers import assert_same_rows, rows_of

from tally.sources import connectors as c
from tally.sources.tables import SCHEMAS, read_table


def test_partitioned_jdbc_read_options():
    opts = c.jdbc_read_options("jdbc:postgresql://db/reports", "region_summary", "id", 0, 1000, 8)
    assert opts["partitionColumn"] == "id" and opts["numPartitions"] == "8"
    assert opts["lowerBound"] == "0" and opts["upperBound"] == "1000"
    with pytest.raises(ValueError):
        c.jdbc_read_options("jdbc:x", "t", "id", None, 10, 4)


def test_object_store_settings_carry_no_credentials():
    conf = c.object_store_settings(endpoint="http://store:9000", path_style=True)
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert not any("secret" in k or "access.key" in k for k in conf)


def test_sample_messages_round_trip(spark, odd):
    samples = read_table(spark, odd, "samples")
    back = c.messages_to_samples(c.samples_to_messages(samples), SCHEMAS["samples"])
    assert_same_rows(rows_of(back), rows_of(samples), "messages")
