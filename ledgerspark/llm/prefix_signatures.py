"""Prefix-filter signatures for set similarity joins, based on Wang et al., "Local Similarity Search" (2016).

Two similar sets are guaranteed to share a signature. A set's tokens are sorted by ascending frequency, and each rare
token is a signature by itself. Frequent tokens would produce false candidate pairs, so they are only indexed in
combinations: pairs in the middle frequency class and triples in the highest. To limit the number of combinations, each
class is hashed into bins and tokens are only combined within a bin.

A set that shares no signature with a prefix is missing at least one token for each token that completed a signature in
that prefix. The prefix is extended until this count exceeds the number of tokens a similar set can be missing.
"""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np

# Tokens are indexed in pairs from a document frequency of 2**5, and in triples from 2**10.
CLASS_LIMITS = (5, 10)


def compute_prefix_signatures(
    size: int, shared_tokens: np.ndarray, log_doc_freqs: np.ndarray, threshold: Fraction
) -> dict[int, int]:
    """Map each signature of a set to its *reach*: the maximum size of a similar set whose first match can be there.

    ``shared_tokens`` are those that also occur in other sets. The remaining tokens sort first and need no signature.
    """
    order = np.lexsort((shared_tokens, log_doc_freqs))
    tokens = shared_tokens[order].tolist()
    arities = (
        1 + np.searchsorted(CLASS_LIMITS, log_doc_freqs[order], "right")
    ).tolist()
    min_overlap = ceil(threshold * size)
    max_overlaps: dict[int, int] = {}
    # A pair of sets uses the smaller set's bins, so cover this set's size and that of any smaller possible match.
    for level in range(min_overlap.bit_length() - 1, size.bit_length()):
        n_bins = _bins_per_class(2**level, threshold)
        bins, overlap = defaultdict(list), len(tokens)
        for token, arity in zip(tokens, arities if n_bins else [1] * len(tokens)):
            if overlap < min_overlap:
                break
            bin_tokens = bins[arity, token % max(n_bins, 1)]
            for other_tokens in combinations(bin_tokens, arity - 1):
                signature = (token + sum(other_tokens)) % 2**63
                max_overlaps[signature] = max(overlap, max_overlaps.get(signature, 0))
            overlap -= len(bin_tokens) >= arity - 1
            bin_tokens.append(token)
    num, denom = threshold.as_integer_ratio()
    return {
        signature: overlap * (num + denom) // num - size
        for signature, overlap in max_overlaps.items()
    }


def _bins_per_class(min_set_size: int, threshold: Fraction) -> int:
    """Return a bin count low enough that the tokens shared by similar sets must complete a combination in some bin.

    Returns 0 for sets too small for one bin; these index every token individually.
    """
    slack_per_bin = sum(range(len(CLASS_LIMITS) + 1))
    return int(threshold * min_set_size / (slack_per_bin + 1))
