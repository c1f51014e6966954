"""Front coding for sorted runs of strings, and a k-way merge using an LCP-aware loser tree.

LCP stands for longest common prefix. Strings are stored as the rows of a zero-padded byte matrix.
See Bingmann, Sanders and Schimek, "Communication-efficient string sorting", 2020.
"""

import numpy as np

_EXHAUSTED = 1 << 30
_VACANT = -1


def argsort_rows(strings: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows in lexicographic order."""
    return np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel(),
        kind="stable",
    )


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the length of each row's common prefix with the previous row, or 0 for the first row."""
    differs = np.ones((len(strings), strings.shape[1] + 1), bool)
    differs[1:, :-1] = strings[1:] != strings[:-1]
    return differs.argmax(axis=1)


def front_code(strings: np.ndarray, lcp: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Strip the prefix each row shares with the previous row and concatenate the remaining bytes."""
    return strings[_unshared_byte_mask(lcp, lengths, strings.shape[1])]


def front_decode(
    tails: np.ndarray, lcp: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Reconstruct the byte matrix from the output of ``front_code``."""
    strings = np.zeros((len(lcp), width), np.uint8)
    strings[_unshared_byte_mask(lcp, lengths, width)] = tails
    rows_to_fill = np.flatnonzero(lcp)
    for column in range(lcp.max(initial=0)):
        rows_to_fill = rows_to_fill[lcp[rows_to_fill] > column]
        is_fill_start = np.diff(rows_to_fill, prepend=-1) > 1
        strings[rows_to_fill, column] = strings[
            np.maximum.accumulate(rows_to_fill * is_fill_start) - 1, column
        ]
    return strings


def merge_runs(
    strings: np.ndarray, lcp: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the non-empty sorted runs delimited by ``offsets`` and return the sort order and LCP array.

    Each entry has an offset-value code: the number of bytes after its common prefix with the last
    string it lost to, and the first of those bytes. Entries compared at a node are coded relative to
    the same string, so the smaller code wins without reading either string. Only ties need a string
    comparison, which starts after the coded byte, so bytes known to be equal are never compared again.
    """
    n_runs, width = len(offsets) - 1, strings.shape[1]
    next_bytes = strings[np.arange(len(strings)), np.minimum(lcp, width - 1)]
    codes = np.where(lcp < width, (width - lcp.astype(np.int64)) << 8 | next_bytes, 0)
    next_codes = np.roll(codes, -1)
    next_codes[offsets[1:] - 1] = _EXHAUSTED
    next_codes = next_codes.tolist()
    parents = np.repeat((n_runs + np.arange(n_runs)) >> 1, np.diff(offsets)).tolist()
    data, to_int = strings.tobytes(), int.from_bytes

    pending_heads = [(head, int(codes[head])) for head in offsets[:-1].tolist()]
    losers = [0] * n_runs
    loser_codes = [_VACANT] * n_runs
    order, winner_codes = [], []
    while True:
        if pending_heads:
            winner, code = pending_heads.pop()
            node = parents[winner]
        elif code == _EXHAUSTED:
            return np.array(order), width - (np.array(winner_codes) >> 8)
        else:
            order.append(winner)
            winner_codes.append(code)
            node, code = parents[winner], next_codes[winner]
            winner += 1
        while node:
            other_code = loser_codes[node]
            if other_code < code:
                loser_codes[node], code = code, other_code
                losers[node], winner = winner, losers[node]
            elif other_code == code and 0 < code < _EXHAUSTED:
                tail_len = (code >> 8) - 1
                end = (winner + 1) * width
                other_end = (losers[node] + 1) * width
                tail = to_int(data[end - tail_len : end])
                other_tail = to_int(data[other_end - tail_len : other_end])
                if other_tail < tail:
                    losers[node], winner, other_end = winner, losers[node], end
                n_unshared = ((tail ^ other_tail).bit_length() + 7) >> 3
                loser_codes[node] = (
                    n_unshared and n_unshared << 8 | data[other_end - n_unshared]
                )
            node >>= 1


def _unshared_byte_mask(lcp: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    columns = np.arange(width, dtype=np.uint8)
    return (columns >= lcp.astype(np.uint8)[:, None]) & (
        columns < lengths.astype(np.uint8)[:, None]
    )
