import json

import pytest

from tributary.sources.topics import kafka_start_options


def test_subscribe_and_offsets():
    opts = kafka_start_options(subscribe="user-info", starting_offsets={"user-info": {0: 5, 1: 7}},
                               max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "user-info"
    assert json.loads(opts["startingOffsets"]) == {"user-info": {"0": 5, "1": 7}}
    assert opts["maxOffsetsPerTrigger"] == "1000"


def test_pattern_and_time():
    opts = kafka_start_options(subscribe_pattern="user-.*", starting_timestamp=1778112000000)
    assert opts["subscribePattern"] == "user-.*" and opts["startingTimestamp"] == "1778112000000"


@pytest.mark.parametrize("kwargs", [
    {}, {"subscribe": "a", "subscribe_pattern": "b"},
    {"subscribe": "a", "starting_offsets": "latest", "starting_timestamp": 1},
    {"subscribe": "a", "starting_offsets": "newest"},
])
def test_invalid_options(kwargs):
    with pytest.raises(ValueError):
        kafka_start_options(**kwargs)
