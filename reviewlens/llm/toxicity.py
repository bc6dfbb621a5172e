"""Toxicity scores: boosted trees over dense text features, calibrated to probabilities."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import read_table
from reviewlens.session import materialize

# Labelled documents that the lexicon and the model are learned from, at most.
MOST_LABELLED = 10_000
# Folds 1 to 4 of crc32(doc_id) mod 5 are for learning, fold 0 is held out.
FOLDS, HELD_OUT = 5, 0
LEXICON_FOLDS, TREE_FOLDS = (1, 2), (3, 4)
STEM_LETTERS = (4, 5, 6, 8, 40)
MOST_STEMS = 400
# A stem must occur in this many toxic documents, and more often there than in
# others by this many standard errors.
MIN_TOXIC, MIN_ERRORS = 3, 5.0
NEAR_CHARS = 40

# Common English insults, known before any label is seen.
INSULTS = """
bastard bitch clown coward creep cretin degenerate disgusting dumb fool freak garbage idiot imbecile jerk liar loser
lunatic maggot moron parasite pathetic pig psycho rat retard scum slut stupid trash vermin weirdo whore worthless
""".split()

# Words for the second person in English, German, French and Spanish.
SECOND_PERSON = re.compile(
    r"\b(?:you|your|yours|yourself|du|dich|dir|dein|deine|ihr|euch|tu|toi|te|vous|votre|ton|usted|ustedes|vosotros)\b")
# Letters with digits or signs between them, as in 1d1ot or st*pid.
OBFUSCATED = re.compile(r"(?<=[^\W\d_])[*@$!#0-9]{1,3}(?=[^\W\d_])")
FEATURES = ["hits", "hit_rate", "distinct_hits", "near_second_person", "capitals", "exclamation", "punctuation",
            "obfuscated"]


def fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def plain(text: str) -> str:
    """Lower case, one space before every word, nothing else between them."""
    return " " + " ".join(re.findall(r"[^\W_]+", text.lower()))


def learn_stems(sample: DataFrame) -> list[str]:
    """Word beginnings that are much commoner in toxic documents than in others.

    ``sample`` has text and toxic (0 or 1). Beginnings catch inflected forms;
    the list is bounded by MOST_STEMS.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = set(plain(text.as_py() or "").split())
                seen[toxic].update({w[:n] for w in words for n in STEM_LETTERS if len(w) >= min(n, 5)})
        for toxic in (0, 1):
            yield pa.RecordBatch.from_pydict({
                "stem": pa.array(seen[toxic].keys(), pa.string()), "toxic": pa.array([toxic] * len(seen[toxic]), pa.int32()),
                "n": pa.array(seen[toxic].values(), pa.int64())})

    clean, toxic = (sample.where(F.col("toxic") == v).count() for v in (0, 1))
    bad, good = (F.coalesce(F.sum(F.when(F.col("toxic") == v, F.col("n"))), F.lit(0)) for v in (1, 0))
    pooled = (F.col("bad") + F.col("good")) / (toxic + clean)
    errors = (F.col("bad") / toxic - F.col("good") / clean) / F.sqrt(
        F.greatest(pooled * (1 - pooled), F.lit(1e-12)) * (1 / toxic + 1 / clean))
    found = (sample.select("text", F.col("toxic").cast("int")).mapInArrow(run, "stem string, toxic int, n long")
             .groupBy("stem").agg(bad.alias("bad"), good.alias("good"))
             .where(F.col("bad") >= MIN_TOXIC).where(errors >= MIN_ERRORS)
             .orderBy(errors.desc(), "stem").limit(MOST_STEMS))
    return sorted({r.stem for r in found.select("stem").collect()} | set(INSULTS))


def with_features(docs: DataFrame, stems: list[str]) -> DataFrame:
    """Replace ``text`` by ``features``, an array in the order of FEATURES, over the whole text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ahocorasick.Automaton()
        for stem in stems:
            matcher.add_word(f" {stem}", stem)
        matcher.make_automaton()
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                words = plain(text)
                # Longer stems end later in the same word; the start tells words apart.
                hits = {end - len(stem): stem for end, stem in matcher.iter(words)} 
                persons = np.array([m.start() for m in SECOND_PERSON.finditer(words)] if hits else [])
                near = sum(len(persons) > 0 and np.abs(persons - at).min() <= NEAR_CHARS for at in hits)
                n_words, n_chars = max(1, words.count(" ")), max(1, len(text))
                signs = sum(map(text.count, "!?.,;:*#$%&"))
                rows.append([float(len(hits)), len(hits) / n_words, float(len(set(hits.values()))), near / n_words,
                             sum(map(str.isupper, text)) / n_chars, text.count("!") / n_words, signs / n_words,
                             sum(1 for _ in OBFUSCATED.finditer(text)) / n_words])
            features = pa.array(rows, pa.list_(pa.float64()))
            others = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in others], features], names=[*others, "features"])

    kept = docs.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return docs.mapInArrow(run, f"{schema}, features array<double>")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted for every row of ``docs``.

    Learns from at most MOST_LABELLED labelled documents outside the held-out
    fold: word beginnings from one half of the folds, trees from the other,
    and the calibration from the first again. Null labels are ignored. If no
    document of one class is left to learn from, every score is the share of
    toxic ones, 0 without labels. Null texts count as empty. Repeated rows are
    scored each.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & (fold(F.col("doc_id")) != HELD_OUT))
              .select(F.col("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id")).limit(MOST_LABELLED))
    # MOST_LABELLED rows of two numbers bound this broadcast.
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                         .withColumn("fold", fold(F.col("doc_id"))), "labelled")
    rows = docs.select(F.col("doc_id"), "text", (fold(F.col("doc_id")) == HELD_OUT).alias("held_out"))
    known = {(r.fold in TREE_FOLDS, r.toxic): r["count"] for r in sample.groupBy("fold", "toxic").count().collect()}
    if len(known) < 4:
        share = sample.agg(F.avg("toxic")).first()[0] or 0.0
        scored = rows.select("doc_id", "held_out", F.lit(float(share)).alias("score"))
    else:
        stems = learn_stems(sample.where(F.col("fold").isin(*LEXICON_FOLDS)))
        described = materialize(with_features(sample.select("doc_id", "fold", "toxic", "text"), stems), "features")
        described = described.withColumn("features", array_to_vector("features")).coalesce(2).cache()
        trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(
            described.where(F.col("fold").isin(*TREE_FOLDS)))
        raw = F.get(vector_to_array("rawPrediction"), F.lit(1))
        curve = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(
            trees.transform(described.where(F.col("fold").isin(*LEXICON_FOLDS))).withColumn("raw", raw)
            .select("raw", F.col("toxic").cast("double")))
        described.unpersist()
        features = with_features(rows, stems).withColumn("features", array_to_vector("features"))
        scored = curve.transform(trees.transform(features).select("doc_id", "held_out", raw.alias("raw"))).select(
            "doc_id", "held_out", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels table."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
