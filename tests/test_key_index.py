"""Tests for recovering a history table's key index after an interrupted write."""

import pytest

from roomsift.sources import key_index, layered
from roomsift.sources.layered import LayeredTable
from tests.support import values


@pytest.mark.parametrize("was_begun", [False, True])
def test_next_load_completes_interrupted_index_build(
    spark, tmp_path, monkeypatch, was_begun
):
    def make_ids(*bounds):
        return spark.range(*bounds, numPartitions=1)

    def find_paths(keys_df):
        return key_index.find_paths_for_keys(
            keys_df, "id", history.path, [history.layer(0)]
        )

    monkeypatch.setattr(key_index, "INDEXED_BYTES", 0)
    history = LayeredTable(spark, str(tmp_path), "id bigint", sorted_by="id")
    with monkeypatch.context() as patch:
        if was_begun:
            patch.setattr(
                key_index,
                "MARK_SUCCESS",
                dict.fromkeys(key_index.MARK_SUCCESS, "false"),
            )
        else:
            patch.setattr(layered, "build_index", lambda *_: None)
        history.add(0, make_ids(0, 100))
    assert find_paths(make_ids(500, 510)) == [history.layer(0)]

    history.add(1, make_ids(100, 110))
    assert find_paths(make_ids(500, 510)) == []
    assert values(history.matching(make_ids(99, 101), ["id"], 2), "id") == [99, 100]
