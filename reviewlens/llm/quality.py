"""Quality rules with host-level verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import WORD, read_table
from reviewlens.session import materialize

SYMBOLS = "[#*$%&|<>]+"
WINDOW = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Rules that a document may break on a sound host, but not on a rejected one.
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES_PER_WORD = 0.1
# A host is rejected when the odds that its documents fail are surely more than
# this many times those of all documents: the rate less so many standard errors.
MAX_HOST_ODDS, STANDARD_ERRORS = 2.0, 3.0
# Documents that the prior is worth: at least 1, and this when hosts do not
# differ more than chance explains.
STRONGEST_PRIOR = 1000.0


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text.

    Repeated words are counted inside one row, without a shuffle. Most texts
    repeat no window of three words, which a set of window hashes tells. For
    the others every window becomes one long, hash bits above and its position
    below, so that sorting the longs brings equal windows together. With n
    words the hash keeps 64 - log2(n) bits, so two different windows of a
    1,000-word text are taken for equal about once in 10^10 texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    step = docs.withColumns({
        "_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        "_lines": lines,
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")})

    def window(i: Column) -> Column:
        return F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])

    step = step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.when(F.size("_words") > WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("_words") - WINDOW), window))})
    bits = F.length(F.bin(F.size("_hashes")))
    step = step.withColumn("_bits", F.when(F.size("_hashes") > F.size(F.array_distinct("_hashes")), bits))
    step = step.withColumn("_windows", F.when(F.col("_bits").isNotNull(), F.sort_array(F.transform(
        "_hashes", lambda h, i: F.call_function("shiftleft", h, F.col("_bits")).bitwiseOR(i.cast("long"))))))

    def same(x: Column, i: Column) -> Column:
        other = F.get("_windows", i)
        return F.coalesce(F.call_function("shiftrightunsigned", x.bitwiseXOR(other), F.col("_bits")) == 0,
                          F.lit(False))

    step = step.withColumns({
        "_repeated": F.filter("_windows", lambda x, i: same(x, i + 1) | same(x, i - 1)),
        "_mask": F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1})
    step = step.withColumn("_starts", F.sort_array(F.transform("_repeated", lambda x: x.bitwiseAND(F.col("_mask")))))
    # Each repeated window adds the words that the one before it did not cover.
    covered = F.aggregate(
        "_starts", F.struct(F.lit(-WINDOW).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n")),
        lambda a: a["n"])
    return step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).select(
        *docs.columns, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (F.lit(100) * F.col("n_repeat_words") > F.lit(MAX_REPEATED_PERCENT) * F.col("n_words")))


def rule_failed() -> Column:
    """Any rule: the base rules, too many symbols or too many duplicate lines."""
    return (base_failed() | (F.col("n_symbols") > F.col("n_words") * F.lit(MAX_SYMBOLS_PER_WORD))
            | (F.col("n_dup_lines") > F.col("n_words") * F.lit(MAX_DUPLICATE_LINES_PER_WORD)))


def host_verdicts(counts: DataFrame, host: str) -> DataFrame:
    """Per host: documents, failures, the shrunk failure rate and whether the host is rejected.

    A beta prior is fitted to the hosts by the method of moments: its mean is
    the failure rate of all documents, its strength follows from how much more
    the hosts' rates vary than chance explains. Small hosts are drawn to the
    mean, so a few bad documents do not condemn a host. Hosts are judged against
    the mean, so that ordinary ones stay however many documents fail
    everywhere. The table is written to the shared folder; its size then decides how it is joined. A null host
    is a host of its own.
    """
    hosts = materialize(
        counts.groupBy(F.col(host).alias("_host"))
        .agg(F.count(F.lit(1)).alias("_docs"), F.sum(rule_failed().cast("long")).alias("_failures")), "hosts")
    rate = F.col("_failures") / F.col("_docs")
    docs, failures, squares, n_hosts = hosts.agg(
        F.sum("_docs"), F.sum("_failures"), F.sum(rate * F.col("_failures")), F.count(F.lit(1))).first()
    mean = (failures or 0) / (docs or 1)
    chance = mean * (1 - mean)
    # Weighted variance of the rates; chance alone gives (hosts - 1) / docs of it.
    excess = (squares or 0) / (docs or 1) - mean * mean - chance * max(n_hosts - 1, 0) / (docs or 1)
    strength = min(STRONGEST_PRIOR, max(1.0, chance / excess - 1)) if excess > 0 else STRONGEST_PRIOR
    shrunk = (F.col("_failures") + F.lit(mean * strength)) / (F.col("_docs") + F.lit(strength))
    error = F.sqrt(shrunk * (1 - shrunk) / (F.col("_docs") + F.lit(strength + 1)))
    limit = MAX_HOST_ODDS * mean / (1 + (MAX_HOST_ODDS - 1) * mean)
    return hosts.withColumn("host_failure_rate", shrunk).withColumn(
        "host_rejected", shrunk - STANDARD_ERRORS * error > limit)


def judge_documents(counts: DataFrame, host: str = "source") -> DataFrame:
    """Add base_failed, host_failure_rate, host_rejected and kept to documents with text counts.

    A document that fails a base rule goes. On a rejected host, one that
    breaks any rule goes too; documents that break none always stay. ``counts``
    is read twice. An empty table gives no rows.
    """
    verdicts = host_verdicts(counts, host).select("_host", "host_failure_rate", "host_rejected")
    return (counts.join(verdicts, F.col(host).eqNullSafe(F.col("_host"))).drop("_host")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~(F.col("host_rejected") & rule_failed())))


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that the rules keep, columns unchanged.

    The documents are written once with their counts, so that each text is
    counted once and no text moves between machines. Null and empty texts go, having
    fewer words than the least.
    """
    mine = {c: f"_doc_{i}" for i, c in enumerate(docs.columns)}
    renamed = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in mine.items()], F.col("text"))
    counts = materialize(with_text_counts(renamed).drop("text"), "text-counts")
    return judge_documents(counts, mine[host]).where("kept").select(*[F.col(n).alias(c) for c, n in mine.items()])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and verdict of every document, with its source as the host."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    counts = materialize(with_text_counts(docs).drop("text"), "text-counts")
    return judge_documents(counts).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_failure_rate", "host_rejected")
