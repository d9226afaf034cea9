"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import pytest

from ebbcast.models.dataset import SampleSet
from ebbcast.session import get_local_session
from ebbcast.sources.tables import read_ledger
from tests import bank


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_local_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # A large UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # The fault-tolerance tests lose shuffle output far more often than a real cluster does.
            "spark.stage.maxConsecutiveAttempts": "100",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def bank_dir(tmp_path_factory):
    """Write the synthetic bank dataset and return its data folder."""
    return bank.write_data_dir(tmp_path_factory.mktemp("bank"), bank.generate_tables())


@pytest.fixture(scope="session")
def bank_samples(spark, bank_dir):
    """Build training samples from the synthetic bank dataset."""
    return SampleSet.from_ledger(read_ledger(spark, bank_dir))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, original_value in original_conf.items():
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)
