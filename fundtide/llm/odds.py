"""Thresholds for comparing randomized hashes, chosen to keep the false negative rate negligible."""

import math

# Maximum probability that one comparison rejects a pair exactly at the similarity threshold.
FALSE_NEGATIVE_RATE = 1e-7


def max_hash_mismatches(n_hashes: int, mismatch_prob: float) -> int:
    """Return the smallest mismatch count that is exceeded with probability at most ``FALSE_NEGATIVE_RATE``."""
    if not 0 < mismatch_prob < 1:
        return round(n_hashes * mismatch_prob)
    tail_prob = 0.0
    for count in range(n_hashes, 0, -1):
        log_comb = math.log(math.comb(n_hashes, count))
        tail_prob += math.exp(
            log_comb
            + count * math.log(mismatch_prob)
            + (n_hashes - count) * math.log1p(-mismatch_prob)
        )
        if tail_prob > FALSE_NEGATIVE_RATE:
            return count
    return 0
