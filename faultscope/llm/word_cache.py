"""LRU cache of token ids per word, since most words in a batch have already been encoded."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faultscope.llm.texts import to_list_array, flatten_lists, list_offsets


class WordCache:
    """Encodes texts by word, caching the ``capacity`` most recent words and calling ``encode_words`` on misses."""

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.ListArray], capacity: int
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, given its list of words."""
        dict_array = words.flatten().cast(pa.string()).dictionary_encode()
        ids, word_offsets = flatten_lists(
            self._look_up(dict_array.dictionary).take(dict_array.indices)
        )
        return to_list_array(ids, word_offsets[list_offsets(words)])

    def _look_up(self, unique_words: pa.Array) -> pa.ListArray:
        batch_positions = (
            pc.index_in(self._words, value_set=unique_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_positions >= 0)
        take_indices = np.full(len(unique_words), -1)
        take_indices[batch_positions[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = len(hits) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids.take(hits), self._encode_words(unique_words.take(misses))]
        ).take(take_indices)

        retained = np.flatnonzero(batch_positions < 0)[
            : max(self._capacity - len(unique_words), 0)
        ]
        self._words = pa.concat_arrays(
            [unique_words[: self._capacity], self._words.take(retained)]
        )
        self._ids = pa.concat_arrays([ids[: self._capacity], self._ids.take(retained)])
        return ids
