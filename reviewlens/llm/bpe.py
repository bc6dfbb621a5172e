"""Byte-pair encoding and decoding with a backtracking encoder.

A greedy choice of the longest vocabulary entry is not what merging pairs in
rank order gives. It is made exact by a check of neighbours: two tokens may
stand side by side only if merging their joint text would keep them apart. The
encoder takes the longest match, falls back to shorter ones when the pair does
not fit, and goes back one token when none fits; no position is tried twice
once it has failed, so the work is linear in the word.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import read_table

TOKENIZER = "word_bpe_49k.json"
WORD_END = "</w>"
# One character that stands for the end of a word inside the encoder.
END = "\0"
MOST_CACHED = 400_000
# Longer strings without a space are encoded anew each time, which bounds the memory of a worker.
LONGEST_CACHED = 64


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes texts and decodes ids for one tokenizer definition (its JSON text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab = {t.replace(WORD_END, END): i for t, i in spec["model"]["vocab"].items()}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_letters()
        self.rank = dict.fromkeys(vocab.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            a, b = a.replace(WORD_END, END), b.replace(WORD_END, END)
            pair, whole = (vocab[a], vocab[b]), vocab[a + b]
            self.merged[pair], self.parts[whole], self.rank[whole] = rank, pair, rank
        self.length = {i: len(t) for t, i in vocab.items()}
        self.matcher = ahocorasick.Automaton()
        for token, i in vocab.items():
            self.matcher.add_word(token, (i, len(token)))
        self.matcher.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.chunks: dict[str, tuple[int, ...]] = {}
        # The offset table: token i is written as texts[offsets[i]:offsets[i + 1]], with a space after it.
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {i: t for t, i in self.specials.items()}
        written = [f"{names.get(i, '')} ".encode() for i in range(max(names) + 1)]
        self.texts = np.frombuffer(b"".join(written), dtype=np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(w) for w in written])])
        self.digits = [str(i) for i in range(len(written))]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the joint text of two tokens keeps the border between them.

        The merges are undone from the latest on. The border falls if the two
        pieces at it could merge before the next piece beyond them was made;
        of equal merges the leftmost comes first.
        """
        a, b, before = left, right, float("inf")
        answer = True
        while True:
            if self.merged.get((a, b), before) < before:
                answer = False
                break
            if self.rank[a] < 0 and self.rank[b] < 0:
                break
            if self.rank[a] > self.rank[b]:
                before, a = self.rank[a], self.parts[a][1]
            else:
                before, b = self.rank[b] + 0.5, self.parts[b][0]
        if len(self.compatible) >= MOST_CACHED:
            self.compatible.clear()
        self.compatible[left, right] = answer
        return answer

    def encode_word(self, word: str) -> list[int]:
        """Tokens of one word, given in the vocabulary's letters."""
        text = word + END
        matches: list[list[int]] = [[] for _ in text]
        last = len(text) - 2
        # Matches come by rising end, so each position gets its tokens from short to long.
        for end, (token, size) in self.matcher.iter(text):
            # A token that ends at the last letter must hold the end of the word too.
            if end != last:
                matches[end - size + 1].append(token)
        tokens: list[int] = []
        known = self.compatible
        at, size = 0, len(text)
        while at < size:
            # What stays in the list has not been tried at this position yet.
            options = matches[at]
            if tokens:
                left = tokens[-1]
                while options:
                    answer = known.get((left, options[-1]))
                    if self.fits(left, options[-1]) if answer is None else answer:
                        break
                    options.pop()
            if options:
                tokens.append(options.pop())
                at += self.length[tokens[-1]]
            else:
                at -= self.length[tokens.pop()]
        return tokens

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        words = self.split.findall(chunk)
        # A word with a comma after it is known if the word is.
        ids = tuple(chain.from_iterable(
            len(words) > 1 and self.chunks.get(w) or self.encode_word(
                w if w.isascii() and w.isprintable() else "".join(map(self.letters.__getitem__, w.encode())))
            for w in words))
        if len(chunk) <= LONGEST_CACHED:
            if len(self.chunks) >= MOST_CACHED:
                self.chunks.clear()
            self.chunks[chunk] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; the strings of special tokens become those tokens."""
        ids: list[int] = []
        for piece in self.special_pattern.split(text):
            if piece in self.specials:
                ids.append(self.specials[piece])
                continue
            # Lower case letter by letter: a final sigma is no exception here.
            plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            known = self.chunks.get
            for chunk in plain.replace("\n", " ").split(" "):
                if chunk:
                    found = known(chunk)
                    ids.extend(self.encode_chunk(chunk) if found is None else found)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The tokens' texts joined by spaces, in UTF-8."""
        if not ids:
            return b""
        tokens = np.asarray(ids)
        start = self.offsets[tokens]
        size = self.offsets[tokens + 1] - start
        first = np.cumsum(size) - size
        return self.texts[np.repeat(start - first, size) + np.arange(size.sum())].tobytes()[:-1]


_encoders: dict[int, WordEncoder] = {}


def encode_documents(docs: DataFrame, tokenizer: str, with_tokens: bool = False) -> DataFrame:
    """Per document: doc_id, n_tokens, ids_sha256, decoded_sha256 and, if asked for, the ids.

    ``tokenizer`` is the path of the definition file, read once and sent to the
    workers (a few MB). Each whole text is encoded and decoded again from its
    ids. Null and empty texts have no tokens; repeated rows give repeated rows;
    other columns are ignored. A worker keeps the tokens of recent words, up to
    a fixed number and length.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    key = hash(definition.value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            _encoders[key] = WordEncoder(definition.value)
        encoder = _encoders[key]
        for batch in batches:
            counts, id_hashes, text_hashes, tokens = [], [], [], []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py() or "")
                counts.append(len(ids))
                id_hashes.append(hashlib.sha256(
                    " ".join(map(encoder.digits.__getitem__, ids)).encode()).hexdigest())
                text_hashes.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
                if with_tokens:
                    tokens.append(pa.array(ids, pa.int32()))
            out = {"doc_id": batch.column(0), "n_tokens": pa.array(counts, pa.int64()),
                   "ids_sha256": pa.array(id_hashes, pa.string()),
                   "decoded_sha256": pa.array(text_hashes, pa.string())}
            if with_tokens:
                ends = np.cumsum([0, *counts]).astype(np.int32)
                out["tokens"] = pa.ListArray.from_arrays(
                    ends, pa.concat_arrays(tokens) if tokens else pa.array([], pa.int32()))
            yield pa.RecordBatch.from_pydict(out)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, schema + (", tokens array<int>" if with_tokens else ""))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, with the tokenizer in TOKENIZER_DIR."""
    return encode_documents(read_table(spark, folder, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
