"""Group words that are spelled almost alike.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Such words share their first or their last half, so words are dealt
by halves, and each deal is searched on its own: its sorted list is scanned
letter by letter, and a row of the edit matrix, three cells wide, is worked out
once for all neighbours in the list that begin alike. A stretch of the list is
left as soon as its common beginning is more than one edit away.

Letters are A-Z, a-z and U+00C0 to U+00FF, and only A-Z are lower-cased.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm import wordhash

#: Shorter and rarer words aren't compared.
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A word's form must be so many times as frequent as the word.
FORM_RATIO = 2
#: Words that a task counts before it hands them on, and words that a task compares.
COUNTED, DEALT = 200_000, 100_000
#: Words that look for near ones at once.
BLOCK = 8192


def count_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """`word` and `n`: how often each run of letters occurs in all texts, from
    `LEAST_LETTERS` letters and `LEAST_COUNT` occurrences on. Null has no words."""
    runs = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}")

    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for rows in batches:
            for part in wordhash.slices(rows.column(0)):
                for found in pc.ascii_lower(part).to_pylist():
                    counts.update(runs.findall(found or ""))
                if len(counts) > COUNTED:
                    yield batch(counts)
                    counts.clear()
        yield batch(counts)

    counted = texts.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _letters(words: list[str], size: int) -> np.ndarray:
    """One row of letters for each word of `size` letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, size)


def _as_bytes(letters: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(letters).view(f"S{letters.shape[1]}").ravel()


def one_edit_apart(words: np.ndarray, others: np.ndarray, longer: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of `words` and `others` that are exactly one edit apart.

    `words` are sorted, different, and of one length. `others` have the same
    length, or one letter more where `longer` says so, and end in zeros. Only
    words whose first `shared` letters are equal are compared.
    """
    size = words.shape[1]
    differs = words[1:] != words[:-1]
    #: Letters that each word has in common with the one before it.
    common = np.concatenate([[-1], differs.argmax(axis=1)])
    starts = np.flatnonzero(common < shared)
    heads = _as_bytes(words[starts, :shared])
    wanted = _as_bytes(others[:, :shared])
    node = np.minimum(np.searchsorted(heads, wanted), len(heads) - 1)
    other = np.flatnonzero(heads[node] == wanted)
    node = node[other]
    # Edits up to this beginning, for one letter fewer, as many, and one more of the other word.
    fewer, same, more = np.ones(len(other), np.int8), np.zeros(len(other), np.int8), np.ones(len(other), np.int8)
    for at in range(shared, size):
        below = np.flatnonzero(common <= at)
        first = np.searchsorted(below, starts)
        counts = np.diff(np.append(first, len(below)))[node]
        parent = np.repeat(np.arange(len(node)), counts)
        node = np.arange(len(parent)) + np.repeat(first[node] - np.cumsum(counts) + counts, counts)
        other, letter = other[parent], words[below[node], at]
        fewer = np.minimum(fewer[parent] + (letter != others[other, at - 1]), same[parent] + 1)
        next_same = np.minimum(np.minimum(same[parent] + (letter != others[other, at]), more[parent] + 1), fewer + 1)
        more = np.minimum(more[parent] + (letter != others[other, at + 1]), next_same + 1)
        kept = np.flatnonzero(np.minimum(np.minimum(fewer, next_same), more) <= 1)
        node, other, fewer, same, more, starts = node[kept], other[kept], fewer[kept], next_same[kept], more[kept], below
    found = np.where(longer[other], more, same) == 1
    return starts[node[found]], other[found]


def _near_in_deal(deal: pa.Table) -> pa.Table:
    """Near words of each word of a deal: their number, and the most frequent."""
    deal = deal.sort_by("word").combine_chunks()
    spelled, n = deal["spelled"].to_pylist(), deal["n"].to_numpy()
    sizes, backwards, length = deal["size"].to_numpy(), deal["backwards"].to_numpy(zero_copy_only=False), pc.utf8_length(deal["word"]).to_numpy()
    kinds = sizes * 2 + backwards
    order = np.argsort(kinds, kind="stable")
    lefts, rights = [np.zeros(0, int)], [np.zeros(0, int)]
    for rows in np.split(order, np.flatnonzero(np.diff(kinds[order])) + 1):
        size, back = int(sizes[rows[0]]), bool(backwards[rows[0]])
        short, long = rows[length[rows] == size], rows[length[rows] > size]
        if not len(short) or len(rows) < 2:
            continue
        letters = _letters([spelled[i] for i in short], size)
        by_letters = np.argsort(_as_bytes(letters), kind="stable")
        letters, short = letters[by_letters], short[by_letters]
        others, rows = np.zeros((len(rows), size + 2), np.uint8), np.concatenate([short, long])
        others[: len(short), :size] = letters
        others[len(short) :, : size + 1] = _letters([spelled[i] for i in long], size + 1)
        longer, front = np.arange(len(rows)) >= len(short), size // 2
        for begin in range(0, len(rows), BLOCK):
            part = slice(begin, begin + BLOCK)
            a, b = one_edit_apart(letters, others[part], longer[part], size - front if back else front)
            b += begin
            if back:
                # Words that also begin alike are found in their other deal.
                from_end = np.arange(front) + (size - front)
                new = (letters[a][:, from_end] != others[b[:, None], from_end + longer[b][:, None]]).any(axis=1)
                a, b = a[new], b[new]
            both = longer[b]
            lefts += [rows[b], short[a[both]]]
            rights += [short[a], rows[b[both]]]
    left, right = np.concatenate(lefts), np.concatenate(rights)
    # Rows are sorted by word, so of equally frequent words the first comes first.
    best = np.lexsort((right, -n[right], left))
    left, right = left[best], right[best]
    first = np.flatnonzero(np.diff(left, prepend=-1))
    return pa.table({
        "word": deal["word"].take(pa.array(left[first])), "n_near": np.diff(np.append(first, len(left))),
        "near_n": n[right[first]], "near": deal["word"].take(pa.array(right[first])),
    })


def near_words(words: DataFrame) -> DataFrame:
    """For each `word` with near words among all: `n_near`, their number, and
    `near` and `near_n`, the most frequent of them; ties go to the first in
    code-point order. `words` has the columns `word` and `n`, no word twice."""

    def half(size: F.Column, backwards: bool) -> F.Column:
        spelled = F.reverse("word") if backwards else F.col("word")
        shared = size - F.floor(size / 2) if backwards else F.floor(size / 2)
        return F.struct(
            size.alias("size"), F.lit(backwards).alias("backwards"), spelled.alias("spelled"),
            F.xxhash64(size, F.lit(backwards), F.substring(spelled, F.lit(1), shared.cast("int"))).alias("half"),
        )

    # A word meets words of its own length and longer ones, then shorter ones.
    size = F.length("word")
    halves = F.array(*(half(s, b) for s in (size, size - 1) for b in (False, True)))
    deals = words.count() * 4 // DEALT + 1
    dealt = words.select("word", "n", F.explode(halves).alias("h")).where(F.col("h.size") >= LEAST_LETTERS)
    dealt = dealt.select("word", "n", "h.size", "h.backwards", "h.spelled", F.pmod("h.half", F.lit(deals)).alias("deal"))
    found = dealt.groupBy("deal").applyInArrow(_near_in_deal, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", (-F.col("best.rank")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """`word` and `root`: where the chain from each `word` to its `form` ends. Each
    turn doubles the steps taken, so their number grows with the chains' logarithm."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def group_variants(texts: DataFrame, text: str = "text") -> DataFrame:
    """One row for each word of `count_words`: `form`, the near word that is most
    frequent, if it is at least `FORM_RATIO` times as frequent as the word, else
    null; `root`, the end of the chain of forms, or the word itself; `n`, `n_near`
    and `form_n`. No text, or none with words, gives no rows."""
    words = count_words(texts, text).checkpoint()
    joined = words.join(near_words(words), "word", "left")
    better = F.col("near_n") >= FORM_RATIO * F.col("n")
    joined = joined.select(
        "word", F.when(better, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(better, F.col("near_n")).alias("form_n")
    ).checkpoint()
    rooted = joined.join(last_forms(joined.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
