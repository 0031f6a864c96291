import pytest

from tests.llm.corpora import Corpus
from threadmill import session
from threadmill.llm import shingles, weighted_minhash

# Thresholds low enough for a few dozen documents to trigger the query plans for hot keys and large inputs.
LARGE_INPUT_CONF = {
    session.SMALL_INPUT_BYTES.key: -1,
    session.CHUNK_ROWS.key: 5,
    session.BROADCAST_BYTES.key: 640,
    shingles.BUCKET_BYTES.key: 20_000,
    shingles.FAN_OUT.key: 3,
    weighted_minhash.TILE_SHINGLES.key: 1_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(params=["small plans", "large plans"])
def either_plans(spark, request):
    settings = LARGE_INPUT_CONF if request.param == "large plans" else {}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def corpus(sample):
    return Corpus(sample.folder)


@pytest.fixture(scope="session")
def large_corpus(large_sample):
    return Corpus(large_sample.folder)
