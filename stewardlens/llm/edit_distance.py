"""Exact edit distance between a pattern and its best-matching substring of a text."""

QGRAM_SIZE = 4


def substring_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum Levenshtein distance between `pattern` and any substring of `text`.

    Uses the bit-parallel algorithm of Myers (1999). The bit vectors `vp` and `vn` mark vertical deltas of +1 and -1
    in a column of the dynamic programming matrix, `hp` and `hn` horizontal deltas, and `d0` zero diagonal deltas.
    """
    match_masks = [0] * 256
    for idx, byte in enumerate(pattern):
        match_masks[byte] |= 1 << idx
    mask = (1 << len(pattern)) - 1
    high_bit = len(pattern) - 1
    vp = mask
    vn = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for byte in text:
        d0 = match_masks[byte] | vn
        d0 = ((d0 & vp) + vp ^ vp | d0) & mask
        hp, hn = vn | (d0 | vp) ^ mask, d0 & vp
        distance += (hp >> high_bit) - (hn >> high_bit)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & mask
        vn = d0 & hp << 1
    return min_distance


def bounded_substring_distance(pattern: bytes, text: bytes, max_distance: int) -> int:
    """Return `substring_distance` if it is at most `max_distance`, and otherwise some value above `max_distance`.

    An edit affects only the q-grams that overlap it, so counting missing q-grams rejects most texts early.
    """
    if pattern in text:
        return 0
    qgram_starts = range(0, len(pattern) - QGRAM_SIZE + 1, QGRAM_SIZE)
    if (
        sum(pattern[start : start + QGRAM_SIZE] not in text for start in qgram_starts)
        > max_distance
    ):
        return max_distance + 1
    return substring_distance(pattern, text)
