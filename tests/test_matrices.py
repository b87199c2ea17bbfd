"""Compare block matrix multiplication with a dense NumPy reference."""

import numpy as np
import pytest

from tests import tables
from tests.comparing import get_physical_plan, collect_sorted_rows
from threadpulse.operators.matrices import repeated_product


@pytest.mark.parametrize("n_cells", [1, 50_000_000])
def test_single_and_multi_block_products_match_dense_product(spark, n_cells):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(30, 30)) * (rng.random((30, 30)) < 0.03)
    matrix[0], matrix[1::4] = 1, 0
    vectors = rng.normal(size=(30, 3))
    vectors[2::4] = 0
    entries = [(*index, matrix[*index]) for index in np.argwhere(matrix).tolist()]
    vector_rows = [
        (index, vector.tolist()) for index, vector in enumerate(vectors) if vector.any()
    ]
    with repeated_product(
        tables.columns(spark, "row column weight", entries), n_cells, 3
    ) as multiply:
        product_df = multiply(tables.columns(spark, "number vector", vector_rows))
        assert "Broadcast" not in get_physical_plan(product_df)
        row_indices, actual = map(list, zip(*collect_sorted_rows(product_df)))
    assert row_indices == np.flatnonzero(matrix.any(axis=1)).tolist()
    assert np.array(actual) == pytest.approx((matrix @ vectors)[row_indices])
