"""Fitting the session's shuffles to the size of the sources."""

import pytest

from starmart.sources import files
from starmart.sources.reader import LINE_BYTES, SHUFFLE_BYTES, fit_shuffles, read_sources

NUMBER, JOINED = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture()
def settings(spark):
    before = {k: spark.conf.get(k) for k in (NUMBER, JOINED)}
    yield lambda: (int(spark.conf.get(NUMBER)), spark.conf.get(JOINED))
    for k, v in before.items():
        spark.conf.set(k, v)


def test_partitions_grow_with_the_order_lines(spark, settings):
    for wanted in (1000, 6000):
        fit_shuffles(spark, wanted * LINE_BYTES)
        number, joined = settings()
        assert number == wanted and int(joined.rstrip("b")) == SHUFFLE_BYTES


def test_small_tables_and_finer_settings_stay_as_they_are(spark, settings, sf001):
    before = settings()
    read_sources(spark, sf001)
    assert settings() == before
    spark.conf.set(NUMBER, 5000)
    spark.conf.set(JOINED, "1m")
    fit_shuffles(spark, 1000 * LINE_BYTES)
    assert settings()[0] == 5000 and settings()[1] in ("1m", "1048576b")


def test_size_of_files_and_folders(spark, scratch):
    files.write_text(spark, scratch, "one", "12345")
    files.write_text(spark, scratch, "two", "123")
    assert [files.size(spark, f"{scratch}{end}") for end in ("/one", "/none")] == [5, 0]
    assert files.size(spark, scratch) >= 8
