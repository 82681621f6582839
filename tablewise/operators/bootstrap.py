"""Bootstrap intervals of the ROC AUC, all resamples in one pass.

How often a row stands in resample r is a Poisson draw from its key and r, so the
resamples depend neither on partitions nor on the order of rows.  Rows are sorted by
score; each task adds up, for all resamples at once, its positives, its negatives and
the pairs they form, and the tasks' few sums are combined in their order.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.shipping import ship_with_tasks

ship_with_tasks(__name__)

#: Chance that a row stands at most 0, 1, 2, ... times in a resample.
POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


#: What the 64 steps of MD5 add, and by how many bits they turn.
SINES = np.array([int(abs(math.sin(i + 1)) * 2 ** 32) for i in range(64)], np.uint32)
TURNS = np.array([turn for four in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for turn in four * 4], np.uint32)
#: Draws made at once: enough to outweigh the calls, few enough for a core's cache.
AT_ONCE = 2 ** 15
#: Rows whose counts are held at once, for the same reason.
ROWS = 2000


def md5_starts(words: list[np.ndarray | None], shape: tuple[int, ...]) -> np.ndarray:
    """The first 8 bytes, as a big-endian number, of the MD5 digest of each padded message.

    ``words`` holds the first four bytes of all messages as little-endian numbers, then
    the next four, and so on; None stands for zeros.  All messages take each step
    together, which is many times faster than a call for each.
    """
    state = [np.full(shape, x, np.uint32) for x in (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)]
    mixed = np.empty(shape, np.uint32)
    for block in range(0, len(words), 16):
        a, b, c, d = (x.copy() for x in state)
        for i in range(64):
            if i < 16:
                word = i
                np.bitwise_xor(c, d, out=mixed)
                mixed &= b
                mixed ^= d
            elif i < 32:
                word = (5 * i + 1) % 16
                np.bitwise_xor(b, c, out=mixed)
                mixed &= d
                mixed ^= c
            elif i < 48:
                word = (3 * i + 5) % 16
                np.bitwise_xor(b, c, out=mixed)
                mixed ^= d
            else:
                word = 7 * i % 16
                np.invert(d, out=mixed)
                mixed |= b
                mixed ^= c
            mixed += a
            mixed += SINES[i]
            if words[block + word] is not None:
                mixed += words[block + word]
            np.left_shift(mixed, TURNS[i], out=a)
            mixed >>= 32 - TURNS[i]
            a |= mixed
            a += b
            a, b, c, d = d, a, b, c
        for before, after in zip(state, (a, b, c, d)):
            before += after
    return state[0].byteswap().astype(np.uint64) << np.uint64(32) | state[1].byteswap()


def _poisson(digests: np.ndarray) -> np.ndarray:
    """The Poisson draw that the first 52 bits of each digest stand for."""
    uniform = ((digests >> np.uint64(12)).astype(float) + 0.5) / 2 ** 52
    counts = np.zeros(digests.shape)
    for limit in POISSON:
        above = uniform >= limit
        if not above.any():
            break
        counts += above
    return counts


def _draw(begun: list[bytes], draws: np.ndarray, digits: int) -> np.ndarray:
    """The counts of keys (columns) in resamples (rows) whose numbers have so many digits; all messages fill as many blocks."""
    ends = np.array([len(text) for text in begun])
    size = (ends[0] + digits + 8) // 64 * 64 + 64
    padded = [(text + b"0" * digits + b"\x80").ljust(size - 8, b"\0") + (8 * (len(text) + digits)).to_bytes(8, "little") for text in begun]
    message = np.ascontiguousarray(np.frombuffer(b"".join(padded), "<u4").reshape(len(begun), -1).T)
    # What a one in each place of the resample's number adds to the words.
    ones = np.zeros((digits, *message.shape), np.uint32)
    for place in range(digits):
        at = ends + digits - 1 - place
        ones[place, at // 4, np.arange(len(begun))] = 256 ** (at % 4)
    numbered = ones.any(axis=(0, 2))
    counts = np.empty((len(draws), len(begun)))
    together = max(1, AT_ONCE // len(begun))
    for first in range(0, len(draws), together):
        some = draws[first: first + together, None]
        words = [row if row.any() else None for row in message]
        for word in np.flatnonzero(numbered):
            words[word] = message[word] + sum((some // 10 ** place % 10).astype(np.uint32) * ones[place, word] for place in range(digits))
        counts[first: first + together] = _poisson(md5_starts(words, (len(some), len(begun))))
    return counts


def resample_counts(keys: list, resamples: int, seed: int) -> np.ndarray:
    """How often each key (column) stands in the whole set (first row, always once) and in each resample."""
    begun = [f"{seed}:{key}:resample:".encode() for key in keys]
    counts = np.ones((resamples + 1, len(keys)))
    for digits in range(1, len(str(resamples)) + 1):
        draws = np.arange(10 ** (digits - 1), min(10 ** digits, resamples + 1))
        blocks = np.array([(len(text) + digits + 8) // 64 for text in begun])
        for own in (np.flatnonzero(blocks == n) for n in np.unique(blocks)):
            counts[draws[:, None], own] = _draw([begun[i] for i in own], draws, digits)
    return counts


class _Sums:
    """Positives, negatives and ordered pairs of rows that come by ascending score."""

    def __init__(self, size: int):
        self.pairs, self.positives, self.negatives = np.zeros((3, size))
        self._score, self._last = None, np.zeros((2, size))  # positives and negatives of the last score, which may go on

    def add(self, scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> None:
        positive, negative = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
        totals = [np.pad(np.cumsum(counts[:, rows], axis=1), ((0, 0), (1, 0))) for rows in (positive, negative)]

        def tied(score):
            """Positives and negatives among these rows that have the score."""
            first, end = (np.searchsorted(scores, score, side) for side in ("left", "right"))
            return np.array([total[:, np.searchsorted(rows, end)] - total[:, np.searchsorted(rows, first)]
                             for total, rows in zip(totals, (positive, negative))])

        # A pair of equal scores counts half.
        below, up_to = (np.searchsorted(scores[negative], scores[positive], side) for side in ("left", "right"))
        ordered = (totals[1][:, below] + totals[1][:, up_to]) / 2
        self.pairs += np.einsum("ij,ij->i", counts[:, positive], ordered) + totals[0][:, -1] * self.negatives
        if scores[0] == self._score:
            found = tied(scores[0])
            self.pairs += (self._last[0] * found[1] - found[0] * self._last[1]) / 2
        self._last = tied(scores[-1]) + (self._last if scores[-1] == self._score else 0)
        self._score = scores[-1]
        self.positives += totals[0][:, -1]
        self.negatives += totals[1][:, -1]


def auc_intervals(scored: DataFrame, group: str, key: str, score: str, label: str, resamples: int = 200, outside: int = 4, seed: int = 42) -> DataFrame:
    """``<group>, rows, auc, low, high``: exact AUC per group and the range of its resamples without ``outside`` on each side.

    ``label`` is 1 or 0.  auc is null if the group lacks a class, low and high if any
    resample does.
    """
    def add_up(batches):
        from pyspark import TaskContext

        sums: dict[str, _Sums] = {}
        for batch in batches:
            groups = np.array(batch.column("group").to_pylist(), object)
            for name in dict.fromkeys(groups.tolist()):
                own = batch.filter(pa.array(groups == name))
                for some in (own.slice(first, ROWS) for first in range(0, own.num_rows, ROWS)):
                    counts = resample_counts(some.column("key").to_pylist(), resamples, seed)
                    sums.setdefault(name, _Sums(resamples + 1)).add(some.column("score").to_numpy(), some.column("label").to_numpy(), counts)
        for name, s in sums.items():
            yield pa.RecordBatch.from_pydict({"group": [name], "task": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              **{c: [getattr(s, c).tolist()] for c in ("pairs", "positives", "negatives")}})

    rows = scored.select(F.col(group).cast("string").alias("group"), F.col(key).alias("key"), F.col(score).cast("double").alias("score"),
                         F.col(label).cast("int").alias("label"))
    # The rows are few bytes but much work, so their number of tasks is fixed, not derived from their size.
    tasks = max(int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions")), scored.sparkSession.sparkContext.defaultParallelism)
    parts = (rows.repartitionByRange(tasks, "group", "score").sortWithinPartitions("group", "score")
             .mapInArrow(add_up, "group string, task int, pairs array<double>, positives array<double>, negatives array<double>"))
    totals: dict[str, np.ndarray] = {}
    for part in sorted(parts.collect(), key=lambda r: r.task):  # a few numbers per task and resample
        pairs, positives, negatives = totals.setdefault(part.group, np.zeros((3, resamples + 1)))
        pairs += np.array(part.pairs) + np.array(part.positives) * negatives
        positives += part.positives
        negatives += part.negatives
    found = []
    for name, (pairs, positives, negatives) in totals.items():
        auc = [p / (a * b) if a and b else None for p, a, b in zip(pairs.tolist(), positives.tolist(), negatives.tolist())]
        drawn = sorted(auc[1:]) if None not in auc else None
        found.append((name, int(positives[0] + negatives[0]), auc[0], *((drawn[outside], drawn[-1 - outside]) if drawn else (None, None))))
    return scored.sparkSession.createDataFrame(found, f"`{group}` string, rows bigint, auc double, low double, high double")
