"""Byte-pair encoding and decoding by speculation and verification.

A word is first cut greedily into the longest tokens. Such a cut is what exact
merging gives if, and only if, exact merging keeps every pair of neighbouring
tokens apart. The pairs of all new words are checked at once, and only words
with a failing pair are merged step by step.
"""

from __future__ import annotations

import json
import os
import unicodedata
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tiffin.llm import wordhash

#: A worker forgets the words that it has encoded when there are more than these.
REMEMBERED = 250_000
END = "</w>"


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it is printable Latin-1,
    else the next letter from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class WordEncoder:
    """Encodes texts with a vocabulary and merges from a tokenizer's JSON file."""

    def __init__(self, spec: str) -> None:
        parsed = json.loads(spec)
        model = parsed["model"]
        self.ids: dict[str, int] = model["vocab"]
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ranks = {pair: i for i, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self._find_tokens()
        self._number_merges(pairs)
        self.letters = _byte_letters()
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words_of = regex.compile(pattern).findall
        self.space = regex.compile(r"\s+")
        #: Ids of words, and of runs of text without white space, four bytes each.
        self.known: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = self._special_chunks()
        self.whole: dict[int, bool] = {}

    def _special_chunks(self) -> dict[str, bytes]:
        return {t: np.int32(i).tobytes() for t, i in self.special.items()}

    def _find_tokens(self) -> None:
        """A search for the longest tokens from the left, in words that each end in a
        line break, and the ids of single letters, inside a word and at its end."""
        self.longest = ahocorasick.Automaton()
        self.lengths = np.zeros(max(self.tokens) + 1, np.int64)
        self.letter_ids = np.full((2, 512), -1)
        for token, i in self.ids.items():
            letters = token.removesuffix(END) or token
            ends = letters != token
            self.longest.add_word(letters + "\n" * ends, i)
            self.lengths[i] = len(letters) + ends
            if len(letters) == 1 and ord(letters) < 512:
                self.letter_ids[int(ends), ord(letters)] = i
        self.longest.make_automaton()

    def _number_merges(self, pairs: list[tuple[str, str]]) -> None:
        """Tables for the check of pairs. Tokens are numbered so that a merged token
        comes after all tokens that are merged earlier; `halves` has the two
        tokens that each is merged from, or the token itself."""
        merged = {a + b: i for i, (a, b) in reversed([*enumerate(pairs)])}
        single = [t for t in self.ids if t not in merged]
        number = {t: i for i, t in enumerate(single)} | {t: len(single) + i for t, i in merged.items()}
        self.size = len(single) + len(pairs)
        self.number = np.zeros(max(self.tokens) + 1, np.int64)
        for token, i in self.ids.items():
            self.number[i] = number[token]
        self.halves = np.tile(np.arange(self.size), (2, 1))
        made = [(number[a] * self.size + number[b], number[a + b]) for a, b in pairs]
        for (a, b), (_, new) in zip(pairs, made):
            self.halves[:, new] = number[a], number[b]
        self.merge_keys, self.merge_results = np.array(sorted(made)).T.copy()
        #: For exact merging: pairs of ids, and the rank and the id that each merges to.
        self.most = max(self.ids.values()) + 2
        ranked = sorted((self.ids[a] * self.most + self.ids[b], i, self.ids[a + b]) for (a, b), i in self.ranks.items())
        self.pair_keys, self.pair_ranks, self.pair_ids = np.array(ranked).T.copy()

    def merge(self, symbols: list[str]) -> list[str]:
        """Exact merging: always the pair of the lowest rank, from the left."""
        symbols = [*symbols]
        if len(symbols) <= 64:
            never = len(self.ranks)
            ranks = [self.ranks.get(p, never) for p in zip(symbols, symbols[1:])]
            while ranks and (least := min(ranks)) < never:
                i = ranks.index(least)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
                del ranks[i]
                for j in (i - 1, i):
                    if 0 <= j < len(ranks):
                        ranks[j] = self.ranks.get((symbols[j], symbols[j + 1]), never)
            return symbols
        # A long word keeps its pairs in a heap, so the time doesn't grow with its square.
        after, before = [*range(1, len(symbols) + 1)], [*range(-1, len(symbols) - 1)]
        waiting = [(self.ranks[p], i, *p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in self.ranks]
        heapify(waiting)
        while waiting:
            _, i, left, right = heappop(waiting)
            j = after[i]
            if symbols[i] != left or j >= len(symbols) or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = left + right, "", after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(symbols) and (pair := (symbols[a], symbols[b])) in self.ranks:
                    heappush(waiting, (self.ranks[pair], a, *pair))
        return [s for s in symbols if s]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each pair of ids is among the merges, and its rank; the number of
        merges if the two don't merge."""
        keys = left * self.most + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return at, np.where(self.pair_keys[at] == keys, self.pair_ranks[at], len(self.ranks))

    def merge_together(self, words: list[str]) -> list[bytes]:
        """Exact merging of many short words. Each step merges the leftmost pair of the
        lowest rank in every word. Letters without an id are left out in the end."""
        found = [b""] * len(words)
        sizes, at = np.array([len(w) for w in words], np.int64), np.arange(len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        last = np.zeros(len(letters), int)
        last[np.cumsum(sizes) - 1] = 1
        ids = self.letter_ids[last, letters]
        never = len(self.ranks)
        ranks = np.full(len(ids), never)
        ranks[:-1] = self._ranks_of(ids[:-1], ids[1:])[1]
        ranks[np.cumsum(sizes) - 1] = never
        while len(at):
            start = np.cumsum(sizes) - sizes
            least = np.minimum.reduceat(ranks, start)
            done = least == never
            if done.any():
                kept = np.repeat(~done, sizes)
                for word, ready in zip(at[done].tolist(), _cut(ids[~kept], sizes[done])):
                    found[word] = ready
                ids, ranks, sizes, at, least = ids[kept], ranks[kept], sizes[~done], at[~done], least[~done]
                if not len(at):
                    break
            word_of = np.repeat(np.arange(len(at)), sizes)
            lowest = np.flatnonzero(ranks == least[word_of])
            lowest = lowest[np.concatenate([[True], np.diff(word_of[lowest]) > 0])]
            ids[lowest] = self.pair_ids[self._ranks_of(ids[lowest], ids[lowest + 1])[0]]
            kept = np.ones(len(ids), bool)
            kept[lowest + 1] = False
            ids, ranks, word_of = ids[kept], ranks[kept], word_of[kept]
            sizes = sizes - 1
            lowest -= np.arange(len(lowest))
            for left in (lowest - 1, lowest):
                left = left[(left >= 0) & (left < len(ids) - 1)]
                ranks[left] = np.where(word_of[left] == word_of[left + 1], self._ranks_of(ids[left], ids[left + 1])[1], never)
            ranks[-1] = never
        return found

    def symbols(self, token: str) -> list[str]:
        """The letters of a token; the mark of a word's end belongs to the last."""
        if token.endswith(END) and len(token) > len(END):
            return [*token[: -len(END) - 1], token[-len(END) - 1 :]]
        return [*token]

    def propose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The longest tokens from the left of all words; how many each word has; and
        whether they make up the word."""
        text = "\n".join(words) + "\n"
        found = np.fromiter(chain.from_iterable(self.longest.iter_long(text)), np.int64).reshape(-1, 2)
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        word_of = np.searchsorted(np.cumsum(sizes), found[:, 0], "right")
        covered = np.bincount(word_of, self.lengths[found[:, 1]], len(words))
        return found[:, 1], np.bincount(word_of, minlength=len(words)), covered == sizes

    def kept_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of ids, whether exact merging keeps the two apart.

        Undo the merges inside both tokens from the last to the first. At each
        step, the parts that touch would have been merged across the border if
        that merge comes before the one that was undone.
        """
        left, right = self.number[left], self.number[right]
        apart = np.ones(len(left), bool)
        at = np.arange(len(left))
        before = np.full(len(left), self.size)
        while len(at):
            keys = left * self.size + right
            found = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
            crossed = (self.merge_keys[found] == keys) & (self.merge_results[found] < before)
            apart[at[crossed]] = False
            undo_left = left > right
            inner_left, inner_right = self.halves[1][left], self.halves[0][right]
            # A letter can't be undone, so the other side is.
            undo_left = np.where(undo_left, inner_left != left, inner_right == right)
            more = ~crossed & np.where(undo_left, inner_left != left, inner_right != right)
            before = np.where(undo_left, left, right + 1)[more]
            left, right = np.where(undo_left, inner_left, left)[more], np.where(undo_left, right, inner_right)[more]
            at = at[more]
        return apart

    def _is_whole(self, token: int) -> bool:
        """Whether merging ever makes this token of its letters."""
        if token not in self.whole:
            self.whole[token] = self.merge(self.symbols(self.tokens[token])) == [self.tokens[token]]
        return self.whole[token]

    def learn(self, words: list[str]) -> None:
        """Encode words that are not yet known, all at once."""
        # Printable ASCII letters stand for themselves.
        written = [w if w.isascii() and w.isprintable() and " " not in w else "".join(map(self.letters.__getitem__, w.encode())) for w in words]
        flat, lengths, complete = self.propose(written)
        owner = np.repeat(np.arange(len(words)), lengths)
        inner = owner[1:] == owner[:-1]
        wrong = ~complete
        single = np.flatnonzero(complete & (lengths == 1))
        tokens, of_word = np.unique(flat[np.searchsorted(owner, single)], return_inverse=True)
        wrong[single] = ~np.array([self._is_whole(t) for t in tokens.tolist()], bool)[of_word]
        apart = self.kept_apart(flat[:-1][inner], flat[1:][inner])
        wrong[owner[1:][inner][~apart]] = True
        self.known.update(zip(words, _cut(flat, lengths)))
        failing = [i for i in np.flatnonzero(wrong).tolist() if len(written[i]) <= 64]
        if failing:
            self.known.update(zip((words[i] for i in failing), self.merge_together([written[i] for i in failing])))
        for i in np.flatnonzero(wrong).tolist():
            if len(written[i]) > 64:
                merged = self.merge(self.symbols(written[i] + END))
                self.known[words[i]] = np.array([self.ids[t] for t in merged if t in self.ids], np.int32).tobytes()

    def _learn_chunks(self, chunks: list[str]) -> None:
        """Encode runs of text without white space that are not yet known."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.chunks) > REMEMBERED:
            self.chunks = self._special_chunks()
        # Lowered letter by letter, so a final sigma is like any other.
        lowered = unicodedata.normalize("NFC", " ".join(chunks)).replace("Σ", "σ").lower().split(" ")
        split = [[c] if c.isascii() and c.isalpha() else self.words_of(c) for c in lowered]
        self.learn([*(set(chain.from_iterable(split)) - self.known.keys())])
        known = self.known
        self.chunks.update((c, known[words[0]] if len(words) == 1 else b"".join(map(known.__getitem__, words))) for c, words in zip(chunks, split))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, four bytes each. Special tokens in a text keep their own ids."""
        chunks = [self._chunks_of(t) for t in texts]
        wanted = set(chain.from_iterable(chunks))
        if wanted - self.chunks.keys():
            # Those that are known may be forgotten meanwhile, so all are asked for then.
            full = len(self.known) > REMEMBERED or len(self.chunks) > REMEMBERED
            self._learn_chunks([*((wanted if full else wanted - self.chunks.keys()) - self.special.keys())])
        return [b"".join(map(self.chunks.__getitem__, text)) for text in chunks]

    def _chunks_of(self, text: str) -> list[str]:
        """The text cut at white space and around special tokens."""
        if any(t in text for t in self.special):
            return [c for i, piece in enumerate(self.split_special.split(text)) for c in ([piece] if i % 2 else self._chunks_of(piece))]
        # Python also cuts at four control characters that are no white space here.
        return self.space.split(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()


def _cut(ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """The ids of words in a row, four bytes each, apart; those that aren't known are left out."""
    if (ids < 0).any():
        word_of, known = np.repeat(np.arange(len(sizes)), sizes), ids >= 0
        ids, sizes = ids[known], np.bincount(word_of[known], minlength=len(sizes))
    data, ends = ids.astype(np.int32).tobytes(), (np.cumsum(sizes) * 4).tolist()
    return [data[i:j] for i, j in zip([0, *ends], ends)]


@lru_cache(1)
def _encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


@dataclass(frozen=True)
class Tokenizer:
    """Column functions for the tokenizer in a JSON file's text, which Spark
    sends to the executors, so they need no copy of the file."""

    spec: str

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Read the file at `path`, by default word_bpe_49k.json in the folder that
        the environment variable TOKENIZER_DIR names."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
            return cls(file.read())

    def _encoded(self, texts: pa.Array) -> pa.Array:
        encoder = _encoder(self.spec)
        found = [ids for part in wordhash.slices(texts, 1 << 20) for ids in encoder.encode([t or "" for t in part.to_pylist()])]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def encode(self, text: Column) -> Column:
        """Token ids of the whole text; none for a null or empty text."""

        @F.arrow_udf(ArrayType(IntegerType()))
        def encoded(texts: pa.Array) -> pa.Array:
            return self._encoded(texts)

        # Spark repeats a deterministic function for every column that uses its result.
        return encoded.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The tokens as text, joined by spaces, with the marks of word ends. Null and
        no ids give an empty text."""
        tokens = self._tokens()

        @F.arrow_udf(StringType())
        def decoded(rows: pa.Array) -> pa.Array:
            return _decoded(rows, tokens)

        return decoded(ids)

    def encode_and_decode(self, text: Column) -> Column:
        """A struct of `ids`, as `encode` gives them, and `decoded`, their text."""
        tokens = self._tokens()

        @F.arrow_udf(StructType([StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]))
        def both(texts: pa.Array) -> pa.Array:
            ids = self._encoded(texts)
            return pa.StructArray.from_arrays([ids, _decoded(ids, tokens)], ["ids", "decoded"])

        return both.asNondeterministic()(text)

    def _tokens(self) -> pa.Array:
        """The text of each id."""
        parsed = json.loads(self.spec)
        texts = {i: t for t, i in parsed["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parsed["added_tokens"]}
        return pa.array([texts.get(i, "") for i in range(max(texts) + 1)], pa.string())


def _decoded(rows: pa.Array, tokens: pa.Array) -> pa.Array:
    parts = []
    for i in range(0, max(len(rows), 1), 1024):
        part = rows.slice(i, 1024)
        ends = np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), tokens.take(part.flatten()))
        parts.append(pc.binary_join(lists, " "))
    return pa.concat_arrays(parts)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    tokenizer = Tokenizer.load()
    docs = spark.read.parquet(f"{root}/documents.parquet")
    docs = docs.select("doc_id", tokenizer.encode_and_decode(F.col("text")).alias("found")).select("doc_id", "found.*")
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
