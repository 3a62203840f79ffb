import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickflow.llm.arrays import Ragged, factorize_keys
from tickflow.llm.packing import (
    pack,
    pack_sorted,
    pack_split,
    unpack,
    unpack_sorted,
    unpack_split,
)

UINT64_VALUES = st.integers(0, 2**64 - 1) | st.integers(0, 63).flatmap(
    lambda bits: st.sampled_from([2**bits - 1, 2**bits])
)


def make_ragged(lists):
    return Ragged.of_lists(pa.array(lists, pa.list_(pa.uint64())))


@settings(deadline=None)
@given(st.lists(st.lists(UINT64_VALUES, max_size=6), max_size=6))
def test_pack_round_trips_whole_and_sliced_columns(lists):
    for pack_fn, unpack_fn in [(pack, unpack), (pack_sorted, unpack_sorted)]:
        column = pack_fn(make_ragged(lists))
        assert unpack_fn(column).to_lists().to_pylist() == lists
        assert (
            unpack_fn(pa.chunked_array([column[1:], column[:1]])).to_lists().to_pylist()
            == lists[1:] + lists[:1]
        )


def test_small_values_and_deltas_encode_to_one_byte():
    assert pack(make_ragged([[0, 127], [], [300]])).to_pylist() == [
        b"\x00\x7f",
        b"",
        b"\xac\x02",
    ]
    assert pack_sorted(make_ragged([[300, 300, 301], [5]])).to_pylist() == [
        b"\xac\x02\x00\x01",
        b"\x05",
    ]


@settings(deadline=None)
@given(st.lists(st.lists(UINT64_VALUES, max_size=6), max_size=6))
def test_pack_split_round_trips_sliced_columns(lists):
    columns = (
        pa.chunked_array([column[1:], column[:1]])
        for column in pack_split(make_ragged(lists))
    )
    assert unpack_split(*columns).to_lists().to_pylist() == lists[1:] + lists[:1]


@settings(deadline=None)
@given(st.lists(UINT64_VALUES.map(lambda value: value >> 1), max_size=9))
def test_factorize_keys_assigns_ascending_codes_for_any_bit_width(keys):
    unique_keys, codes = factorize_keys(np.array(keys * 2, np.int64))
    assert (
        unique_keys.tolist() == sorted(set(keys))
        and unique_keys[codes].tolist() == keys * 2
    )
