"""Group the words of a corpus that differ by one letter, and lead rare spellings to common ones.

Words are compared as entries of a sorted list. Going through it letter by
letter, words with a common beginning share one row of the edit matrix, of which
only the band around the diagonal matters, and a range of words is left as soon
as its common beginning alone needs more than one edit.

To spread the list over tasks, each word is cut into three parts. One edit leaves
two of them as they are, so words meet under the two parts that they share and
only the third is compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.llm.storage import stored

#: Parts of a word, of which one edit changes one.
PARTS = 3
#: List entries that a task compares together, about; those under one key are never parted.
PORTION = 50_000


def word_counts(docs: DataFrame, letters: str = r"A-Za-zÀ-ÿ", text_column: str = "text") -> DataFrame:
    """How often each run of `letters` occurs in all texts, as word and n; A-Z count as a-z."""
    lower = F.translate(text_column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.explode(F.regexp_extract_all(lower, F.lit(f"[{letters}]+"), F.lit(0)))
    return docs.select(words.alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _common_beginnings(codes: np.ndarray, start: np.ndarray, length: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Letters that each entry has in common with the one before; -1 where another group begins."""
    common = np.zeros(len(start), dtype=np.int64)
    rows = np.flatnonzero(group[1:] == group[:-1]) + 1
    common[np.append(True, group[1:] != group[:-1])] = -1
    depth = 0
    while len(rows):
        rows = rows[np.minimum(length[rows], length[rows - 1]) > depth]
        rows = rows[codes[start[rows] + depth] == codes[start[rows - 1] + depth]]
        common[rows] += 1
        depth += 1
    return common


def near_entries(texts: list[str], group: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of entries of one group that are one edit apart, found for those marked in `query`.

    `texts` must be distinct and in order within each group, and groups in one piece.
    Returns the querying entry, the other one, and whether the other one begins with
    all of the first.
    """
    length = np.array([len(text) for text in texts], dtype=np.int64)
    codes = np.append(np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4"), np.uint32(0)).astype(np.int64)
    start = np.cumsum(length) - length
    common = _common_beginnings(codes, start, length, group)
    edges = np.flatnonzero(np.append(common, -1) < 0)
    one = np.flatnonzero(query)
    place = np.searchsorted(edges, one, side="right")
    low, high = edges[place - 1], edges[place]
    # edits between the letters so far and the query's beginnings that are one shorter, as long and one longer
    band = np.stack([np.full(len(one), 2), np.zeros(len(one), dtype=np.int64), np.where(length[one] > 0, 1, 2)])
    whole = np.zeros(len(one), dtype=bool)
    found = [np.zeros((3, 0), dtype=np.int64)]
    depth = 0
    while len(one):
        whole |= (length[one] == depth) & (band[1] == 0)
        # an entry that ends here is the first of its range
        over = length[one] - depth + 1
        ends = np.flatnonzero((length[low] == depth) & (over >= 0) & (over <= 2))
        ends = ends[band[over[ends], ends] == 1]
        found.append(np.stack([one[ends], low[ends], whole[ends]]))
        # the ranges that the next letter parts
        heads = np.flatnonzero((common <= depth) & (length > depth))
        stops = np.flatnonzero(np.append(common, -1) <= depth)
        first, last = np.searchsorted(heads, low), np.searchsorted(heads, high)
        parts = last - first
        old = np.repeat(np.arange(len(one)), parts)
        head = heads[np.repeat(first - np.cumsum(parts) + parts, parts) + np.arange(parts.sum())]
        one, whole, band, low, high = one[old], whole[old], band[:, old], head, stops[np.searchsorted(stops, head, side="right")]
        letter = codes[start[low] + depth]
        differs = [np.where((depth + k >= 0) & (depth + k < length[one]), codes[np.minimum(start[one] + max(depth + k, 0), len(codes) - 1)] != letter, 2) for k in (-1, 0, 1)]
        shorter = np.minimum(band[0] + differs[0], band[1] + 1)
        same = np.minimum(np.minimum(band[1] + differs[1], band[2] + 1), shorter + 1)
        longer = np.minimum(band[2] + differs[2], same + 1)
        band = np.stack([shorter, same, longer])
        going = np.flatnonzero(band.min(axis=0) <= 1)
        one, whole, band, low, high = one[going], whole[going], band[:, going], low[going], high[going]
        depth += 1
    return tuple(np.concatenate(found, axis=1))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, in both directions.

    `words` has the distinct, non-null column word, with at least `PARTS` letters each,
    and n. The result has word, n, other and other_n.
    """
    length = F.length("word")
    keys = []
    for longer in (0, 1):
        for part in range(PARTS):
            # a longer word is cut as the shorter ones that it may meet
            size = length - longer
            begin, end = F.floor(size * part / PARTS).cast("int"), F.floor(size * (part + 1) / PARTS).cast("int")
            left, right = F.substring("word", F.lit(1), begin), F.substring("word", end + 1 + longer, length)
            middle = F.substring("word", begin + 1, end - begin + longer)
            keys.append(F.struct(F.concat_ws(" ", F.lit(part), size, left, right).alias("key"), middle.alias("middle"), F.lit(bool(longer)).alias("longer"), F.lit(part == PARTS - 1).alias("last")))
    entries = words.select("word", "n", F.inline(F.array(*keys)))
    portions = 1 + 2 * PARTS * words.count() // PORTION
    return entries.groupBy(F.pmod(F.xxhash64("key"), F.lit(portions))).applyInArrow(_near_pairs, "word string, n bigint, other string, other_n bigint")


def _near_pairs(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by([("key", "ascending"), ("middle", "ascending")]).combine_chunks()
    group = entries["key"].combine_chunks().dictionary_encode().indices.to_numpy()
    longer, last = entries["longer"].to_numpy(), entries["last"].to_numpy()
    one, other, whole = near_entries(entries["middle"].to_pylist(), group, ~longer)
    # a letter added at the end of a part also begins the next part, under which the pair is found again
    kept = (whole == 0) | last[one]
    one, other = one[kept], other[kept]
    back = longer[other]
    one, other = np.append(one, other[back]), np.append(other, one[back])
    words = entries.select(["word", "n"])
    return pa.Table.from_arrays([*words.take(pa.array(one)).columns, *words.take(pa.array(other)).columns], names=["word", "n", "other", "other_n"])


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, least_ratio: int = 5, letters: str = r"A-Za-zÀ-ÿ", text_column: str = "text") -> DataFrame:
    """Lead every word of the corpus to the more common word that it may be a variant of.

    Words are runs of `letters` in any text, with A-Z counted as a-z, that have
    `least_letters` letters (`PARTS` at least) and `least_count` occurrences. Two are near if one
    inserted, deleted or replaced letter makes them equal. A word's form is its most
    frequent near word, the first in code-point order of equally frequent ones, if
    that is `least_ratio` (more than 1) times as frequent as the word.

    The result has one row per word: word, n, n_near (near words), form and form_n
    (null without a form), and root, where the forms' own forms lead in the end; a
    word without a form is its own root. Null and empty texts hold no words; rows that
    repeat count each time. Other columns are ignored, and an empty table gives no rows.
    """
    words = stored(word_counts(docs, letters, text_column).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min_by(F.struct("other", "other_n"), F.struct(-F.col("other_n"), "other")).alias("best"))
    joined = words.join(near, "word", "left")
    form = F.when(F.col("best.other_n") >= least_ratio * F.col("n"), F.col("best"))
    found = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form["other"].alias("form"), form["other_n"].alias("form_n")), "word_forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # every round doubles the number of forms that are followed; counts grow from form to form, so there are few
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left"), "word_roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
