import pytest

from hearthline.session import get_local_session
from tests.messy import write_messy_tables
from tests.support import Tables, sample_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_local_session(
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone that is neither UTC nor the plants' zone and has a DST transition on 29 March 2026.
            "spark.sql.session.timeZone": "Europe/Berlin",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> Tables:
    folder = tmp_path_factory.mktemp("messy")
    write_messy_tables(folder)
    return Tables(folder)


@pytest.fixture(scope="session")
def sample() -> Tables:
    return Tables(sample_folder("sf0.01"))
