"""Round-trip tests for delta-encoded arrays and record batch resizing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.arrays import (
    lengths_to_bounds,
    from_delta_blobs,
    resize_batches,
    to_delta_blobs,
)

INT64_VALUES = (
    st.integers(-200, 200)
    | st.sampled_from([-(2**63), 2**63 - 1])
    | st.integers(-(2**63), 2**63 - 1)
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.lists(INT64_VALUES, min_size=3, max_size=3), max_size=5), max_size=5
    )
)
def test_delta_blobs_decode_independently_and_in_any_order(row_groups):
    matrix = np.array(sum(row_groups, []), np.int64).reshape(-1, 3)
    blobs = to_delta_blobs(
        matrix, lengths_to_bounds([len(rows) for rows in row_groups])
    )
    for selection in (slice(None), slice(1, None), slice(None, None, -1)):
        assert from_delta_blobs(blobs[selection], 3).tolist() == sum(
            row_groups[selection], []
        )


def test_sorted_rows_with_large_ids_encode_to_about_one_byte_per_value():
    matrix = np.column_stack([10**15 + 7 * np.arange(1000), np.zeros(1000, np.int64)])
    assert (
        len(to_delta_blobs(matrix, np.array([0, 1000]))[0].as_py()) < 1.01 * matrix.size
    )


def test_resize_splits_large_batches_and_coalesces_small_ones():
    input_batch = pa.record_batch({"number": np.arange(3000)})
    batches = list(
        resize_batches(
            [
                input_batch[:2000],
                input_batch[:0],
                *(input_batch[i : i + 1] for i in range(2000, 3000)),
            ],
            800,
        )
    )
    assert pa.concat_batches(batches) == input_batch
    assert all(800 <= batch.nbytes <= 1200 for batch in batches[:-1])
