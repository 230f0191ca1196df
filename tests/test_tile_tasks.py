"""Tests that tasks build tiles with little memory overhead beyond the tiles themselves."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from factorloom.functions.arrow import to_single_list
from factorloom.plans import tile_tasks

ITEM_BLOCKS, BATCH_ROWS = 12, 10_000


def as_text(numbers):
    return pc.utf8_lpad(pa.array(numbers).cast(pa.string()), 20, "0")


def generate_entry_batches(count, convert_ids):
    """Yield batches with duplicate cells, new IDs in each batch and an empty last item block."""
    rng = np.random.default_rng(0)
    for batch_index in range(count):
        users, items = rng.integers(count - batch_index, 1000, (2, BATCH_ROWS))
        yield pa.record_batch(
            {
                "block": np.full(BATCH_ROWS, 3, np.int32),
                "partner_block": np.int32(items % (ITEM_BLOCKS - 1)),
                "user": convert_ids(users),
                "item": convert_ids(items),
                "rating": rng.random(BATCH_ROWS),
            }
        )


def measure_peak_memory_bytes(task, batches):
    """Return peak NumPy and Arrow memory, sampled whenever the task consumes or yields a batch."""
    baseline_bytes = pa.total_allocated_bytes()
    samples = []

    def track_memory(batch_iter):
        for batch in batch_iter:
            samples.append(
                tracemalloc.get_traced_memory()[0]
                + pa.total_allocated_bytes()
                - baseline_bytes
            )
            yield batch

    tracemalloc.start()
    try:
        assert sum(map(len, track_memory(task(track_memory(batches)))))
    finally:
        tracemalloc.stop()
    return max(samples)


def cut(batches):
    return tile_tasks.cut_all(batches, ITEM_BLOCKS)


@pytest.mark.parametrize("ids", [pa.array, as_text])
def test_tiling_preserves_all_entries_of_large_block(ids):
    (user_index, *tiles), actual = (
        pa.Table.from_batches(cut(generate_entry_batches(30, ids))).to_pylist(),
        [],
    )
    assert user_index["users"] == sorted(set(user_index["users"]))
    assert [tile["partner_block"] for tile in tiles] == list(range(ITEM_BLOCKS))
    for tile in tiles:
        rows, cols = (np.frombuffer(tile[name], np.int32) for name in ("rows", "cols"))
        users = np.int64(user_index["users"])[rows]
        items = np.int64(tile["items"])[cols]
        assert (np.diff(users * 1000 + items) >= 0).all()
        assert (items % (ITEM_BLOCKS - 1) == tile["partner_block"]).all()
        actual.append(np.stack([users, items, np.frombuffer(tile["ratings"])]))
    input_batch = pa.concat_batches(list(generate_entry_batches(30, pa.array)))
    actual = np.hstack(actual)
    expected = np.stack([input_batch[name] for name in ("user", "item", "rating")])
    np.testing.assert_array_equal(
        actual[:, np.lexsort(actual)], expected[:, np.lexsort(expected)]
    )


@pytest.mark.parametrize("ids", [pa.array, as_text])
def test_tiling_does_not_buffer_ids_of_all_entries(ids):
    list(cut(generate_entry_batches(1, ids)))
    assert (
        measure_peak_memory_bytes(cut, generate_entry_batches(200, ids))
        < 28 * 200 * BATCH_ROWS
    )


def test_item_block_memory_does_not_grow_with_user_block_count():
    def generate_item_id_batches(num_user_blocks):
        for block_index in reversed(range(num_user_blocks)):
            items = as_text(np.arange(block_index, block_index + 5000))
            yield pa.record_batch(
                {"block": np.int32([2]), "items": to_single_list(items)}
            )

    (block,) = tile_tasks.united(generate_item_id_batches(100))
    assert block.to_pylist() == [
        {"block": 2, "ids": as_text(np.arange(5099)).to_pylist()}
    ]
    small_input_peak, large_input_peak = (
        measure_peak_memory_bytes(tile_tasks.united, generate_item_id_batches(count))
        for count in (10, 100)
    )
    assert large_input_peak < 1.2 * small_input_peak
