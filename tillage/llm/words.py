"""Words of many texts at once, as Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are split together; a longer text is split alone.
CHUNK_BYTES = 8_000_000


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of about ``most`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    number = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(texts)]
    yield from (texts.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text: all that stands between ASCII white space. A null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(pa.array(before[offsets - offsets[0]], pa.int32()), words.filter(filled))
