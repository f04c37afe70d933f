"""Per-shard suffix arrays, longest common prefix (LCP) arrays, and merging of sorted suffixes.

Finding duplicate substrings of a given length only requires prefixes of that length, so sorting
and comparison stop at ``depth`` bytes.
"""

import numpy as np

from orderloom.llm.arrays import mark_run_starts

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_BYTES = 2**21 - 1


def sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return a view of every 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def _pack_leading_symbols(
    data: np.ndarray, max_bits: int, depth: int
) -> tuple[np.ndarray, int]:
    """Pack up to ``depth`` leading symbols of each suffix into a key of at most ``max_bits`` bits.

    The alphabet is compacted to the byte values in use. Return the keys and the symbols per key.
    """
    codes = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint64)
    symbol_bits = int(codes[-1]).bit_length()
    n_symbols = min(max_bits // symbol_bits, depth)
    keys = np.concatenate([codes.take(data), np.zeros(n_symbols - 1, np.uint64)])
    n_packed = 1
    while n_packed < n_symbols:
        # The two halves may overlap; OR is safe because the overlapping symbols are identical.
        step = min(n_packed, n_symbols - n_packed)
        keys = keys[:-step] << symbol_bits * step | keys[step:]
        n_packed = n_packed + step
    return keys, n_packed


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by the first ``depth`` bytes and then by position.

    Uses Larsson-Sadakane prefix doubling. Suffixes that share their first ``h`` bytes form a group,
    ranked by its position in the array. Each pass sorts every group by the rank of the suffix ``h``
    bytes ahead, which doubles ``h``. Singleton groups are final and are skipped in later passes.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard of {size} bytes exceeds {MAX_SHARD_BYTES}")
    suffix_array = np.empty(size, np.int64)
    if not size:
        return suffix_array
    position_bits = size.bit_length()
    keys, sorted_depth = _pack_leading_symbols(data, 64 - position_bits, depth)
    ranks = np.zeros(size + depth, np.int32)
    suffixes = np.arange(size)
    slots = np.arange(size, dtype=np.int32)
    while len(slots):
        keys <<= position_bits
        keys |= suffixes.view(np.uint64)
        keys.sort()
        suffix_array[slots] = suffixes = (keys & (2**position_bits - 1)).view(np.int64)
        if sorted_depth == depth:
            break
        keys >>= position_bits
        is_group_start = mark_run_starts(keys)
        ranks[suffixes] = group_ranks = np.maximum.accumulate(
            (slots + 1) * is_group_start
        )
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots.take(unsorted)
        suffixes = suffixes.take(unsorted)
        step = min(sorted_depth, depth - sorted_depth)
        keys = group_ranks.take(unsorted).astype(np.uint64) << position_bits
        keys |= ranks[step:].take(suffixes).view(np.uint32)
        sorted_depth += step
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``depth``.

    As in Kasai's algorithm, suffixes are processed in text order. A suffix's LCP is its left
    neighbour's minus one, provided their predecessors are also adjacent in the text. Bytes are
    compared only at the end of each such chain, vectorized across all chains.
    """
    size = len(data)
    if not size:
        return np.empty(0, np.int32)
    padded = np.concatenate([data, np.zeros(depth + 16, np.uint8)])
    predecessors = np.empty(size, np.int32)
    predecessors[suffix_array[0]], predecessors[suffix_array[1:]] = (
        size,
        suffix_array[:-1],
    )
    continues_chain = (np.diff(predecessors) == 1) & (
        data[:-1] == padded.take(predecessors[:-1])
    )
    chain_ends = np.flatnonzero(np.append(~continues_chain, True))

    words = sliding_uint64_words(padded).copy()
    end_predecessors = predecessors.take(chain_ends).astype(np.int64)
    match_lengths = np.zeros(len(chain_ends), np.int32)
    active = slice(None)
    for offset in range(0, depth, 8):
        diff_bits = words[offset:].take(chain_ends[active]) ^ words[offset:].take(
            end_predecessors[active]
        )
        match_lengths[active] += np.bitwise_count((diff_bits & -diff_bits) - 1) >> 3
        active = active[diff_bits == 0] if offset else np.flatnonzero(diff_bits == 0)

    match_ends = (
        chain_ends
        + np.minimum(match_lengths, size - np.maximum(chain_ends, end_predecessors))
    ).astype(np.int32)
    chain_ids = np.cumulative_sum(
        ~continues_chain, dtype=np.int32, include_initial=True
    )
    return np.minimum(
        match_ends.take(chain_ids) - np.arange(size, dtype=np.int32), depth
    ).take(suffix_array)


class SuffixMerger:
    """Merges sorted runs of equal-length suffixes using binary search.

    Merged suffixes are stored in sorted levels of geometrically decreasing size, so adding a short
    run does not copy all previously merged data.
    """

    def __init__(self) -> None:
        self._levels: list[np.ndarray] = []

    def add(self, run: np.ndarray) -> np.ndarray:
        """Merge a sorted run of distinct suffixes and return a mask of those already seen."""
        is_duplicate = np.zeros(len(run), bool)
        for level in self._levels:
            is_duplicate |= level.take(level.searchsorted(run), mode="clip") == run
        if not is_duplicate.all():
            merged = run[~is_duplicate]
            while self._levels and len(self._levels[-1]) <= 2 * len(merged):
                level = self._levels.pop()
                merged = np.insert(level, level.searchsorted(merged), merged)
            self._levels.append(merged)
        return is_duplicate
