"""Tests that the optimized sort helpers match their NumPy equivalents."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from landfall.llm.arrays import unique_with_inverse, stable_argsort

# Small values, arbitrary values, and large values that differ only in the bits displaced by packed indices.
VALUES = (
    st.integers(0, 9) | st.integers(0, 2**64 - 1) | st.integers(2**64 - 9, 2**64 - 1)
)


@given(st.lists(st.integers(0, 9)) | st.lists(VALUES))
def test_argsort_and_unique_match_numpy(values):
    values = np.array(values, np.uint64)
    assert np.array_equal(stable_argsort(values), np.argsort(values, kind="stable"))
    assert all(
        map(
            np.array_equal,
            unique_with_inverse(values),
            np.unique(values, return_inverse=True),
        )
    )
