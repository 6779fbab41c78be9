"""Hash arrays: columns as written and read back."""

from __future__ import annotations

import numpy as np

from tagsmith.llm.arrays import COUNTS, HashArray, encoded, write_file


def test_counts_of_any_size(tmp_path):
    keys = np.arange(7, dtype=np.uint64)
    counts = np.array([1, 254, 255, 256, 3, 70_000, 2], float)
    types = {"key": "u8", "word": "u4", "count": COUNTS}
    shards = []
    for bucket, n in enumerate((7, 2)):  # the second has no count above 254
        own = keys[:n] + np.uint64(bucket << 63)
        parts = [p for c, t in zip((own, own, counts[:n]), types.values(), strict=True) for p in encoded(c, t)]
        shards.append((bucket, write_file(str(tmp_path), parts), n, []))
    array = HashArray(1, shards, types)
    assert array.column(0, "count").tolist() == counts.tolist()
    assert array.column(1, "count").tolist() == [1, 254]
    found = array.find(np.array([5, 1 << 63, 2, 1, 99, (1 << 63) + 1], np.uint64))
    assert found.tolist() == [5, 7, 2, 1, -1, 8]
    assert array.take("count", found[found >= 0]).tolist() == [70_000, 1, 255, 254, 254]
