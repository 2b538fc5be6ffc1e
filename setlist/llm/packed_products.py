"""Exact inner products of integer vectors, several for each multiplication."""

from __future__ import annotations

import numpy as np

#: Integers of up to so many bits are exact in floating point, which has the fastest matrix product.
EXACT_BITS = 53
#: Vectors that share one integer when that integer is wider than ``EXACT_BITS``.
WIDE_FIELDS = 8


def packed_products(anchors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The product of each row of ``anchors`` with each row of ``others``, as int64.

    Components are first made non-negative. The same component of several other
    vectors then goes into separate fields of one integer, each wide enough for
    a whole product, so that one multiplication by an anchor's component serves
    them all and no field runs into the next.
    """
    size = anchors.shape[1]
    if not size or not len(anchors) or not len(others):
        return np.zeros((len(anchors), len(others)), np.int64)
    low, low_other = int(anchors.min()), int(others.min())
    a, b = anchors - low, others - low_other
    width = max(1, (size * int(a.max()) * int(b.max())).bit_length())
    kind, fields = (np.float64, EXACT_BITS // width) if width <= EXACT_BITS else (object, WIDE_FIELDS)
    padded = np.zeros((-(-len(b) // fields) * fields, size), np.int64)
    padded[:len(b)] = b
    packed = sum(padded[field::fields].astype(kind) * (1 << field * width) for field in range(fields))
    totals = a.astype(kind) @ packed.T
    if kind is np.float64:
        totals = totals.astype(np.int64)
    products = np.empty((len(a), len(padded)), np.int64)
    for field in range(fields):
        products[:, field::fields] = (totals >> field * width) & (1 << width) - 1
    # Take back what the shifts of both sides added.
    return (products[:, :len(b)] + low * b.sum(axis=1) + low_other * a.sum(axis=1)[:, None] + size * low * low_other)
