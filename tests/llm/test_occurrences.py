import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from platbook.llm.arrays import stable_argsort
from platbook.llm.occurrences import (
    keys_to_arrow,
    rank_keys,
    keys_to_numpy,
    text_shard,
    unpack_records,
)
from platbook.llm.seeds import find_shared_seeds
from platbook.llm.stages import keyed_texts
from tests.llm.samples import documents, generate_text


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_stable_argsort_orders_values_differing_only_in_low_bits(values):
    assert stable_argsort(np.array(values, np.uint64)).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )


def test_keys_round_trip_through_numpy_and_rank_nulls_first():
    pairs = [(0, 5), (None, 5), (-3, 9), (0, -5), (None, 5), (2**62, 0)]
    keys = pa.array(pairs, pa.struct({"doc_id": pa.int64(), "variant": pa.int64()}))
    assert keys_to_arrow(keys_to_numpy(keys)) == keys
    assert rank_keys(keys_to_numpy(keys)).tolist() == [3, 0, 1, 2, 0, 4]


def test_occurrences_are_packed_into_few_blocks_by_text_shard(spark):
    rows = [(doc_id, generate_text(1, 3_000)) for doc_id in (None, *range(-15, 15))]
    texts = keyed_texts(documents(spark, rows)).selectExpr(
        "key", "binary(text) AS text"
    )
    seeds, text_shards = find_shared_seeds(texts, 5, 10)
    blocks = seeds.toArrow()
    keys = keys_to_arrow(unpack_records(blocks["occurrences"])["key"]).to_pylist()
    assert len(keys) > 100 * len(blocks)
    shards = np.repeat(blocks["text_shard"].to_numpy(), blocks["size"].to_numpy())
    expected = set(
        map(tuple, texts.select("key.*", text_shard("key", text_shards)).collect())
    )
    assert {(*key.values(), shard) for key, shard in zip(keys, shards)} == expected
