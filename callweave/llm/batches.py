"""Arrow batches of texts, cut so that work on a whole batch has bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 1_000_000


def by_text_size(batches: Iterable[pa.RecordBatch], most: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` bytes of ``text``; a row stays whole."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        number = np.cumsum(sizes, dtype=np.int64) // most
        cuts = np.flatnonzero(np.diff(number, prepend=-1))
        for start, stop in zip(cuts, [*cuts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)
