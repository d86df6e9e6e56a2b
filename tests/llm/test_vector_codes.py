"""Vector codes against plain k-means in whole numbers."""

import numpy as np
import pytest

from stratus.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, keys int"


def plain_version(vectors):
    whole = np.floor(vectors.astype(np.float64) * 4096).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(whole, 8, axis=1):
        book = part[:16].copy()
        for step in range(7):
            distances = ((part[:, None] - book) ** 2).sum(2)
            code = distances.argmin(1)
            for k in set(code) if step < 6 else ():
                book[k] = part[code == k].sum(0) // (code == k).sum()
        codes.append(code)
        errors = errors + distances.min(1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in row) for row in np.stack(codes, 1)], errors, np.stack(books)


@pytest.mark.parametrize("count,width", [(3000, 32), (500, 8), (9, 16)])
def test_equals_plain_version(spark, count, width):
    draw = np.random.default_rng(count)
    vectors = (draw.integers(0, 5, (count, 1)) + draw.normal(size=(count, width)) / 4).astype(np.float32)
    vectors[count // 2 :: 7] = vectors[0]  # ties and repeated vectors
    rows = [(k, v.tolist(), int(k % 3) or None, "x", 1) for k, v in enumerate(vectors)]
    odd = [None, [], [None] * width, [float("nan")] * width, [float("inf")] * width, [1.0] * (width + 8), [1e30] * width]
    rows += [(count + k, v, 1, "x", 1) for k, v in enumerate(odd)]
    coded, books = vector_codes.code_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = sorted(map(tuple, coded.select("vec_id", "code", "error", "label").collect()))
    codes, errors, expected_books = plain_version(vectors)
    assert [row[:3] for row in found] == list(zip(range(count), codes, errors.tolist()))
    assert [row[3] for row in found] == [k % 3 or None for k in range(count)]
    assert (books == expected_books).all()


def test_empty_and_unusable_vectors(spark):
    rows = spark.createDataFrame([(1, None, 1, "x", 1), (2, [1.0, 2.0], 1, "x", 1)], SCHEMA)
    coded, books = vector_codes.code_vectors(rows)
    assert coded.count() == 0 and books.size == 0


def test_curve_visits_every_cell_of_a_grid_in_unit_steps():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 2), -1).reshape(-1, 2)
    # Spread over the curve's resolution, so that each grid point is one cell.
    order = vector_codes.hilbert_order(grid)
    assert sorted(order) == list(range(64))
    assert np.abs(np.diff(grid[order], axis=0)).sum(1).mean() < 1.5
