"""The language of documents by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of one fixed public vocabulary.
A word can be cut into pieces in many ways; its probability in a language is
the sum over all of them, which a forward pass adds up position by position.
The piece probabilities are learned by expectation maximisation: the expected
number of times each piece is used, over all segmentations of the words of
documents whose language is known.

Words are runs of letters in lower case. Each distinct word of an Arrow batch
is scored once, all words of one length together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reviewlens.llm.common import read_table
from reviewlens.session import materialize

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
UNKNOWN = "und"
FOLDS, HELD_OUT = 4, 2
# Documents of each language to learn from; all, if there are fewer.
MOST_DOCUMENTS = 1000
ROUNDS = 4
# Uses of every piece that each language is credited with beforehand.
PRIOR_USES = 0.1
# Forward sums are brought back near 1 after so many letters.
RESCALE_EVERY = 16
BASE = np.uint64(0x9E3779B97F4A7C15)


def substring_hashes(letters: np.ndarray, start: int, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """(end, hashes) of the substrings from ``start``, growing letter by letter, for each row."""
    hashes = np.zeros(len(letters), np.uint64)
    for end in range(start + 1, min(start + longest, letters.shape[1]) + 1):
        hashes = (hashes + letters[:, end - 1]) * BASE
        hashes ^= hashes >> np.uint64(29)
        yield end, hashes


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and letters (one row a word, as code points) of all words of each length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    letters = np.frombuffer("".join([words[i] for i in order]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    at = 0
    for length, count in zip(*np.unique(lengths, return_counts=True), strict=True):
        end = at + length * count
        yield order[:count], letters[at:end].reshape(count, length)
        order, at = order[count:], end


class Vocabulary:
    """Hashes of the pieces that can occur in lower-case words; the last id stands for other letters."""

    def __init__(self, pieces: list[str]) -> None:
        kept = [p for p in set(pieces) if p == p.lower() and (p.removeprefix(WORD_START) or "a").isalpha()]
        hashes = np.zeros(len(kept), np.uint64)
        for at, letters in by_length(kept):
            hashes[at] = list(substring_hashes(letters, 0, letters.shape[1]))[-1][1]
        self.hashes = np.sort(hashes)
        self.longest = max(map(len, kept))
        self.size = len(kept) + 1

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows whose hash is that of a piece, and the pieces' ids."""
        ids = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        rows = np.flatnonzero(self.hashes[ids] == hashes)
        return rows, ids[rows]

    def uses(self, letters: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, rows, piece ids) of all pieces in words of one length, by start."""
        found = []
        for start in range(letters.shape[1]):
            for end, hashes in substring_hashes(letters, start, self.longest):
                rows, ids = self.find(hashes)
                if end == start + 1 and len(rows) < len(letters):
                    # A letter outside the vocabulary is a piece of its own kind.
                    every = np.full(len(letters), self.size - 1)
                    every[rows] = ids
                    rows, ids = np.arange(len(letters)), every
                if len(rows):
                    found.append((start, end, rows, ids))
        return found


def forward(uses: list, chances: np.ndarray, count: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Summed chance of all segmentations of each word's beginnings, and the log of each word's.

    The sums of words longer than RESCALE_EVERY are scaled on the way; only
    their logarithm is then of use.
    """
    sums = np.zeros((length + 1, count, chances.shape[1]))
    sums[0] = 1
    logs = np.zeros((count, chances.shape[1]))
    before = 0
    for start, end, rows, ids in uses:
        if start != before and start % RESCALE_EVERY == 0:
            scale = sums[start].copy()
            sums[start:] /= scale
            logs += np.log(scale)
        before = start
        sums[end][rows] += sums[start][rows] * chances[ids]
    return sums, logs + np.log(sums[length])


def log_chances(words: list[str], vocabulary: Vocabulary, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word (row) in each language (column)."""
    out = np.zeros((len(words), chances.shape[1]))
    for at, letters in by_length([WORD_START + w for w in words]):
        # Few words at a time where they are long, to bound the memory of the sums.
        step = max(1, (1 << 18) // letters.shape[1])
        for i in range(0, len(at), step):
            part = letters[i:i + step]
            out[at[i:i + step]] = forward(vocabulary.uses(part), chances, len(part), part.shape[1])[1]
    return out


def expected_uses(words: list[str], counts: np.ndarray, vocabulary: Vocabulary, chances: np.ndarray) -> np.ndarray:
    """How often each piece is used in each language, over all segmentations of the counted words."""
    total = np.zeros((vocabulary.size, chances.shape[1]))
    for at, letters in by_length([WORD_START + w for w in words]):
        length = letters.shape[1]
        if length > RESCALE_EVERY:
            continue
        uses = vocabulary.uses(letters)
        sums, _ = forward(uses, chances, len(at), length)
        rest = np.zeros_like(sums)
        rest[length] = counts[at] / sums[length]
        for start, end, rows, ids in reversed(uses):
            ahead = rest[end][rows] * chances[ids]
            rest[start][rows] += ahead
            for language in range(chances.shape[1]):
                total[:, language] += np.bincount(ids, sums[start][rows, language] * ahead[:, language],
                                                  vocabulary.size)
    return total


def words_of(texts: pa.Array) -> pa.ListArray:
    """The runs of letters of each text in lower case; there may be empty ones at the ends."""
    plain = pc.utf8_normalize(pc.utf8_lower(pc.fill_null(texts, "")), "NFC")
    return pc.split_pattern(pc.replace_substring_regex(plain, r"\P{L}+", " "), " ")


def word_counts(sample: DataFrame, languages: list[str]) -> DataFrame:
    """word and n, its count in each of ``languages``, over the sample's whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(batch.column(1))
            rows = pa.table({"lang": batch.column(0).take(pc.list_parent_indices(words)), "word": words.flatten()})
            counts = rows.group_by(["lang", "word"]).aggregate([([], "count_all")])
            yield from counts.rename_columns(["lang", "word", "n"]).to_batches()

    counts = sample.select("lang", "text").mapInArrow(run, "lang string, word string, n long").where("word <> ''")
    return counts.groupBy("word").agg(F.array(*[
        F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)) for name in languages]).alias("n"))


def learn_pieces(sample: DataFrame, languages: list[str], vocabulary: Vocabulary) -> np.ndarray:
    """Probability of each piece (row) in each language (column), from a bounded sample.

    Words of more than RESCALE_EVERY letters are left out here, not in scoring.
    """
    counts = materialize(word_counts(sample, languages), "word-counts")
    context = sample.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)
    chances = np.full((vocabulary.size, len(languages)), 1 / vocabulary.size)
    for _ in range(ROUNDS):
        # Pieces times languages bound the broadcast and what comes back.
        now = context.broadcast(chances)

        def run(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
                total = expected_uses(batch.column(0).to_pylist(), n, shared.value, now.value)
                piece, language = np.nonzero(total)
                yield pa.RecordBatch.from_pydict(
                    {"piece": piece.astype(np.int32), "language": language.astype(np.int32),
                     "uses": total[piece, language]})

        uses = counts.mapInArrow(run, "piece int, language int, uses double").groupBy("piece", "language").agg(
            F.sum("uses").alias("uses")).toArrow()
        chances = np.full((vocabulary.size, len(languages)), PRIOR_USES)
        chances[uses["piece"].to_numpy(), uses["language"].to_numpy()] += uses["uses"].to_numpy()
        chances /= chances.sum(axis=0)
        now.unpersist()
    return chances


def fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % FOLDS


def predict_languages(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score (0 to 1) for every row of ``docs``.

    ``docs`` has doc_id, text and lang, other columns are ignored. Piece
    probabilities come from about MOST_DOCUMENTS whole texts of each language,
    chosen by a hash of doc_id, never from the held-out fold or from rows without a language. The score is
    the probability of the predicted language given the text, if all languages
    are equally likely; equal ones go to the first by name. Texts that are null
    or have no letter get ``und`` and score 0, and so does every text if there
    is nothing to learn from. Repeated rows are predicted each.
    """
    known = docs.where(F.col("lang").isNotNull() & (fold(F.col("doc_id")) != HELD_OUT)).select("lang", "doc_id", "text")
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    sample = materialize(known.join(counts, "lang").where(F.pmod(F.xxhash64("doc_id"), "n") < MOST_DOCUMENTS)
                         .select("lang", "text"), "sample")
    languages = sorted(r.lang for r in sample.select("lang").distinct().collect())
    rows = docs.select("doc_id", F.coalesce(fold(F.col("doc_id")) == HELD_OUT, F.lit(False)).alias("held_out"), "text")
    if not languages:
        return rows.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = SentencePieceProcessor(model_file=vocabulary_file)
    vocabulary = Vocabulary([model.id_to_piece(i) for i in range(model.get_piece_size())])
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, learn_pieces(sample, languages, vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, chances = shared.value
        names = np.array([*languages, UNKNOWN], object)
        for batch in batches:
            words = words_of(batch.column(2))
            known = words.flatten().dictionary_encode()
            distinct = known.dictionary.to_pylist()
            # The empty strings between runs of letters say nothing.
            real = np.array([w != "" for w in distinct], bool)
            chance = log_chances(distinct, vocabulary, chances) * real[:, None]
            used = known.indices.to_numpy()
            parents = pc.list_parent_indices(words).to_numpy()
            totals = np.stack([np.bincount(parents, chance[used, k], len(batch)) for k in range(len(languages))], axis=1)
            lettered = np.bincount(parents, real[used], len(batch)) > 0
            best = totals.argmax(axis=1)
            share = 1 / np.exp(totals - totals.max(axis=1)[:, None]).sum(axis=1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "held_out": batch.column(1),
                "lang_pred": pa.array(names[np.where(lettered, best, len(languages))], pa.string()),
                "score": np.where(lettered, share, 0.0)})

    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, "
                                "lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, with the piece vocabulary in TOKENIZER_DIR."""
    return predict_languages(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
