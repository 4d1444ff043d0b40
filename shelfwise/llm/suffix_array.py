"""Suffix arrays by induced sorting, with each step done for whole buckets in numpy."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


class RollingHash:
    """64-bit hashes of any stretch of ``symbols`` in constant time."""

    def __init__(self, symbols: np.ndarray):
        # Large odd numbers stand for the symbols, as small ones collide in powers of two.
        spread = (symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        spread ^= spread >> np.uint64(32)
        power = np.full(len(symbols), BASE)
        power[:1] = 1
        np.multiply.accumulate(power, out=power)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(spread * power, dtype=np.uint64)])
        self.back = np.full(len(symbols) + 1, INVERSE)
        self.back[0] = 1
        np.multiply.accumulate(self.back, out=self.back)

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return self._mixed((self.sums[start + length] - self.sums[start]) * self.back[start])

    def windows(self, length: int) -> np.ndarray:
        """The hashes of all stretches of one ``length``, in order."""
        count = max(len(self.sums) - length, 0)
        return self._mixed((self.sums[length:] - self.sums[:count]) * self.back[:count])

    @staticmethod
    def _mixed(value: np.ndarray) -> np.ndarray:
        value ^= value >> np.uint64(29)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        value ^= value >> np.uint64(32)
        return value


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes of ``text``, small whole numbers from 1; a 0 is put behind it.

    A suffix is of type S if it is smaller than the next one, else L.  The leftmost
    S in each row of them starts a substring that reaches to the next such place.
    Sorting these substrings, and from them the suffixes that start there, is
    enough: all others follow by induction in linear time.
    """
    symbols = np.concatenate([text, [0]]).astype(np.int16 if text.max(initial=0) < 1 << 15 else np.int64)
    small = _small_types(symbols)
    starts = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(starts) < 2:
        return _induce(symbols, small, starts)[1:]
    order = _induce(symbols, small, starts)
    marked = np.zeros(len(symbols), bool)
    marked[starts] = True
    order = order[marked[order]]
    return _induce(symbols, small, starts[_sort_by_names(symbols, starts, order)])[1:]


def _small_types(symbols: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the next; a run of equal symbols shares the type of its end."""
    ends = np.flatnonzero(np.concatenate([symbols[1:] != symbols[:-1], [True]]))
    after = np.concatenate([symbols[ends[:-1] + 1], [0]])
    return np.repeat(np.concatenate([after[:-1] > symbols[ends[:-1]], [True]]), np.diff(ends, prepend=-1))


def _sort_by_names(symbols: np.ndarray, starts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Order of the suffixes at ``starts``, from their substrings sorted in ``order``.

    Equal substrings share a rank, the place of the first of them.  Each further level
    sorts those that still share one by the rank of what follows, which stands for
    twice as many substrings.
    """
    hashes, count = RollingHash(symbols), len(starts)
    number = np.zeros(len(symbols), np.int64)
    number[starts] = np.arange(count)
    sorted_ = number[order]
    lengths = (np.diff(starts, append=len(symbols) - 1) + 1)[sorted_]
    keys = hashes.of(order, np.minimum(lengths, len(symbols) - order))
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (lengths[1:] != lengths[:-1])])
    ranks, places, reach = np.zeros(count + 1, np.int64), np.arange(count), 1  # nothing follows the last: 0
    while True:
        ranks[sorted_[places]] = places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] + 1
        places = places[~(new & np.append(new[1:], True))]
        if not len(places):
            return sorted_
        shared = sorted_[places]
        both = ranks[shared] << count.bit_length() | ranks[np.minimum(shared + reach, count)]
        again = _order(both, 2 * count.bit_length())
        sorted_[places], both = shared[again], both[again]
        new = np.concatenate([[True], both[1:] != both[:-1]])
        reach *= 2


def _order(keys: np.ndarray, bits: int) -> np.ndarray:
    """Stable order of ``keys`` of so many bits; with their numbers behind them, plain sorting is much faster."""
    room = len(keys).bit_length()
    if bits + room > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << room | np.arange(len(keys))) & ((1 << room) - 1)


def _induce(symbols: np.ndarray, small: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Suffixes sorted by induction from those at ``starts``, in the order given.

    Buckets of equal first symbols are visited in order.  All suffixes of a bucket
    that are known at once put the suffixes before them into their buckets together.
    """
    n, width = len(symbols), int(symbols.max()) + 1
    sizes = np.bincount(symbols, minlength=width)
    ends = np.cumsum(sizes)
    firsts = ends - sizes
    out = np.full(n, -1, np.int32)
    by_bucket = starts[np.argsort(symbols[starts], kind="stable")]
    known = np.concatenate([[0], np.cumsum(np.bincount(symbols[starts], minlength=width))])

    def place(found: np.ndarray, want_small: bool, at: np.ndarray, step: int) -> None:
        before = found[found > 0] - 1
        before = before[small[before] == want_small]
        if len(before):
            first = symbols[before]
            order = np.argsort(first, kind="stable")
            first = first[order]
            new = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
            counts = np.diff(new, append=len(first))
            rank = np.arange(len(first)) - np.repeat(new, counts)
            out[at[first] + step * rank] = before[order]
            at[first[new]] += step * counts

    present = np.flatnonzero(sizes)
    heads = firsts.copy()
    for c in present:
        done = firsts[c]
        while done < heads[c]:
            block = out[done:heads[c]]
            done = heads[c]
            place(block, False, heads, 1)
        place(by_bucket[known[c]:known[c + 1]], False, heads, 1)
    tails = ends - 1
    for c in present[::-1]:
        done = ends[c] - 1
        while done > tails[c]:
            block = out[tails[c] + 1:done + 1][::-1]
            done = tails[c]
            place(block, True, tails, -1)
        place(out[firsts[c]:heads[c]][::-1], True, tails, -1)
    out[0] = n - 1
    return out


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int, least: int = 1) -> np.ndarray:
    """Per suffix, in text order, the symbols it shares with the one sorted before it, up to ``most``.

    Fewer than ``least`` count as none.  Only suffixes that share so many are searched further.
    """
    hashes, n = RollingHash(text), len(text)
    windows = hashes.windows(least)
    pairs = np.flatnonzero(np.maximum(order[1:], order[:-1]) < len(windows))
    pairs = pairs[windows[order[pairs + 1]] == windows[order[pairs]]]
    here, before = order[pairs + 1].astype(np.int64), order[pairs].astype(np.int64)
    room = np.minimum(n - np.maximum(here, before), most)
    shared = np.full(len(here), least)
    step = 1 << (most - least).bit_length() >> 1
    while step:
        open_ = np.flatnonzero(shared + step <= room)
        at = shared[open_]
        same = hashes.of(here[open_] + at, step) == hashes.of(before[open_] + at, step)
        shared[open_[same]] += step
        step >>= 1
    out = np.zeros(n, np.int64)
    out[here] = shared
    return out
