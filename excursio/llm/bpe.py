"""Byte-level BPE over whole texts: encoding in numpy merge rounds, decoding by table lookup.

The symbols of many distinct words lie in one flat array.  Each round looks every neighbouring pair
up by binary search over the sorted pair keys, finds each word's lowest-ranked pair and merges all
its places, until no word has a known pair left.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# How byte-level vocabularies split a text before merging.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Distinct words a worker remembers before it starts afresh, and texts handled at once.
WORD_MEMORY = 600_000
TEXT_BYTES = 4 << 20
# A line separator between pieces that are split together: white space that never joins a word.
MARK = "\u2028"
NO_RANK = np.int64(1) << 40


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others as 256 and up."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge table, token bytes and special tokens of a byte-level BPE tokenizer file's content."""

    def __init__(self, content: str):
        import regex

        spec = json.loads(content)
        ids, byte_of = spec["model"]["vocab"], _byte_of_symbol()
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.pair_ids = np.array([ids[a + b] for a, b in merges], np.int64)
        self.byte_ids = np.zeros(256, np.int64)
        for symbol, byte in byte_of.items():
            self.byte_ids[byte] = ids[symbol]
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        raw = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        raw |= {i: token.encode() for token, i in self.specials.items()}
        pieces = [raw.get(i, b"") for i in range(max(raw) + 1)]
        self.piece_ends = np.cumsum([len(p) for p in pieces])
        self.piece_sizes = np.array([len(p) for p in pieces], np.int64)
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.words = regex.compile(WORD_PATTERN).findall
        self.special_split = (regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")").split
                              if self.specials else None)
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.known_ids, self.known_ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge rank of the pairs that begin at ``at``; pairs never cross words."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = (symbols[at] << 32) | symbols[after]
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (self.pair_keys[found] == keys) & (word[at] == word[after]) & (after > at)
        return np.where(known, self.pair_ranks[found], NO_RANK)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one flat array, and the number of ids of each word."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        symbols = self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        word = np.repeat(np.arange(len(words)), np.array([len(w) for w in data], np.int64))
        rank = self.ranks(symbols, word, np.arange(len(symbols)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(symbols))))
            live = lowest < NO_RANK
            hit = np.flatnonzero(live & (rank == lowest))
            if len(hit):
                # In a run of overlapping pairs (a a a), every second one merges, from the left.
                begins = np.concatenate(([True], hit[1:] != hit[:-1] + 1))
                hit = hit[(np.arange(len(hit)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]) % 2 == 0]
            done.append((word[~live], symbols[~live]))
            symbols[hit] = self.pair_ids[rank[hit]]
            keep = live
            keep[hit + 1] = False
            merged = (np.cumsum(keep) - 1)[hit]
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            changed = np.concatenate((merged, merged[merged > 0] - 1))
            rank[changed] = self.ranks(symbols, word, changed)
        word, symbols = (np.concatenate(x) for x in zip(*done)) if done else (word, symbols)
        order = np.argsort(word, kind="stable")
        return symbols[order].astype(np.int32), np.bincount(word, minlength=len(words))

    def pieces(self, text: str) -> list[str]:
        """Cut ``text`` before single blanks, where a word always begins, or else into its words."""
        if self.special_split and "<" in text and any(s in text for s in self.specials):
            return [w for i, part in enumerate(self.special_split(text))
                    for w in ([part] if i % 2 else self.words(part))]
        return self.words(text) if "\0" in text else text.replace(" ", "\0 ").split("\0")

    def add(self, fresh: list[str]) -> None:
        """Remember the ids of strings not seen before.

        A piece that begins or ends inside a run of white space stands for nothing by itself: its
        place is -1, and texts with such pieces are split as a whole.
        """
        self.remember(set(fresh).intersection(self.specials))
        alone = [p for p in fresh if p and MARK not in p and p not in self.specials and not (p[-1].isspace() or p[0].isspace() and (p[0] != " " or p[1].isspace()))]
        self.place.update(dict.fromkeys(set(fresh).difference(alone, self.specials, [""]), -1))
        self.store([""] if "" in fresh else [], [], [0] if "" in fresh else [])
        words = self.words(MARK.join(alone)) if alone else []
        counts = np.diff(np.flatnonzero(np.array([True, *(w == MARK for w in words), True]))) - 1 if alone else []
        words = [w for w in words if w != MARK]
        self.remember(set(words))
        ids, sizes = self.runs(self.places(words))
        self.store(alone, ids, np.diff(np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts)).astype(int)]))

    def remember(self, words: set[str]) -> None:
        """Merge the words among ``words`` that are not known yet."""
        new = [w for w in words if self.place.get(w, -1) < 0]
        plain, special = [w for w in new if w not in self.specials], [w for w in new if w in self.specials]
        ids, sizes = self.merge(plain)
        self.store(plain + special, np.append(ids, [self.specials[w] for w in special]), np.append(sizes, np.ones(len(special), int)))

    def store(self, keys: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.place.update(zip(keys, range(len(self.known_ends) - 1, len(self.known_ends) - 1 + len(keys))))
        self.known_ends = np.append(self.known_ends, self.known_ends[-1] + np.cumsum(sizes)).astype(np.int64)
        self.known_ids = np.append(self.known_ids, ids).astype(np.int32)

    def places(self, keys: list[str]) -> np.ndarray:
        return np.fromiter(map(self.place.__getitem__, keys), np.int64, len(keys))

    def runs(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the remembered strings at ``place`` in one flat array, and the number of ids of each."""
        sizes = self.known_ends[place + 1] - self.known_ends[place]
        ends = np.cumsum(sizes)
        return self.known_ids[np.arange(ends[-1] if len(ends) else 0)
                              + np.repeat(self.known_ends[place] - (ends - sizes), sizes)], sizes

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one flat array, and the number of ids of each text."""
        if len(self.place) > WORD_MEMORY:
            self.forget()
        split = [self.pieces(text or "") for text in texts]
        flat = list(chain.from_iterable(split))
        self.add(list(set(flat).difference(self.place)))
        place, counts = self.places(flat), np.array([len(found) for found in split], np.int64)
        if len(place) and place.min() < 0:
            for i in np.unique(np.repeat(np.arange(len(texts)), counts)[place < 0]):
                whole = self.special_split(texts[i]) if self.special_split else [texts[i]]
                split[i] = [w for k, part in enumerate(whole) for w in ([part] if k % 2 else self.words(part))]
                self.remember(set(split[i]))
            place, counts = self.places(list(chain.from_iterable(split))), np.array([len(found) for found in split], np.int64)
        ids, sizes = self.runs(place)
        bounds = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts)).astype(np.int64)]
        return ids, np.diff(bounds)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are not UTF-8 become U+FFFD."""
        sizes = self.piece_sizes[ids]
        ends = np.cumsum(sizes)
        begin = self.piece_ends[ids] - sizes
        flat = self.piece_bytes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - sizes), sizes)].tobytes()
        bounds = np.append(0, ends)[np.append(0, np.cumsum(counts)).astype(np.int64)]
        return [flat[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])]


_loaded: dict[str, Vocabulary] = {}


def _vocabulary(content: str) -> Vocabulary:
    """The vocabulary, built once per Python worker."""
    key = str(hash(content))
    if key not in _loaded:
        _loaded[key] = Vocabulary(content)
    return _loaded[key]


def _with_column(frame: DataFrame, name: str, kind, content: str,
                 value: Callable[[Vocabulary, pa.Array], Iterator[pa.Array]]) -> DataFrame:
    """Append column ``name``, made from the last column of ``frame`` in bounded pieces."""
    shared = frame.sparkSession.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                n = 1
                while at + n < batch.num_rows and n < 512 and batch.slice(at, 2 * n).nbytes < TEXT_BYTES:
                    n *= 2
                part = batch.slice(at, n)
                at += part.num_rows
                columns = part.columns[:-1] + [value(vocabulary, part.column(part.num_columns - 1))]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names[:-1], name])

    fields = [*frame.schema.fields[:-1], StructField(name, kind)]
    return frame.mapInArrow(run, StructType(fields))


def encode(documents: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace column ``text`` by ``ids``, its token ids, moved to the end.

    ``tokenizer`` is the content of a byte-level BPE tokenizer file.  Special tokens written out in a
    text become their ids.  Null and empty texts get an empty array.
    """
    def value(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
        flat, counts = vocabulary.encode(texts.to_pylist())
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), flat)

    rest = [F.col(f"`{c}`") for c in documents.columns if c not in (text, ids)]
    return _with_column(documents.select(*rest, text), ids, ArrayType(IntegerType()), tokenizer, value)


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace column ``ids`` by ``text``, the text its tokens stand for, moved to the end."""
    def value(vocabulary: Vocabulary, tokens: pa.Array) -> pa.Array:
        counts = np.diff(tokens.offsets.to_numpy())
        return pa.array(vocabulary.decode(tokens.flatten().to_numpy(zero_copy_only=False), counts), pa.string())

    rest = [F.col(f"`{c}`") for c in encoded.columns if c not in (text, ids)]
    return _with_column(encoded.select(*rest, F.coalesce(ids, F.array().cast("array<int>")).alias(ids)),
                        text, StringType(), tokenizer, value)


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_digests(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: number of tokens, digest of its ids and digest of the text decoded from them."""
    encoded = (encode(documents.select("doc_id", "text"), tokenizer)
               .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids"))
    return (decode(encoded, tokenizer)
            .withColumn("decoded_sha256", F.sha2("text", 256)).drop("text"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file())
