"""Query jobs over a folder of review tables.

Every job takes ``(spark, tables)``, where ``tables`` is a folder holding
``reviews.parquet`` and its sibling tables, reads the whole tables it needs and
returns a lazy DataFrame. The default parameters are those of the standard
command list (top 4 by average, threshold 20, top 100 words, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import (approx, editions, evaluation, factor_search, fair_scores, fold_in, graph, helpfulness,
                                  history, keywords, model_choice, pagerank, ranking, recommend, scores, similar, words)
from reviewlens.plans import command_report as command_report_job
from reviewlens.plans import ingest, reports
from reviewlens.session import materialize, work_dir
from reviewlens.sources import commands, requests, review_lines
from reviewlens.sources.tables import read_holdout, read_reviews, read_table

# Parameters of the standard command list.
TOP_K_PRODUCTS = 4
MIN_REVIEWS = 20
MIN_REVIEWS_SWEEP = (20, 15, 10, 5)
TOP_K_WORDS = 100
TOP_Y_PRODUCTS = 100
TOP_X_WORDS = 10
TOP_K_HELPFUL = 100
SIMILAR_PRODUCTS = 10
PRODUCT_KEYWORDS = 10
TEST_SHARE = 0.2
PRODUCT_FRAGMENT = "7K"
PRODUCT_EXACT = "X4TNZC7P53"


def average_score(spark: SparkSession, tables: str) -> DataFrame:
    """Mean star score over all reviews, rounded to 5 places."""
    return scores.average_score(read_reviews(spark, tables))


def product_average_score(spark: SparkSession, tables: str,
                          fragment: str = PRODUCT_FRAGMENT) -> DataFrame:
    """Pooled mean score of the reviews whose product id contains ``fragment``."""
    return scores.product_average_score(read_reviews(spark, tables), fragment)


def product_average_score_exact(spark: SparkSession, tables: str,
                                product: str = PRODUCT_EXACT) -> DataFrame:
    """Mean score of one product, matched by exact id."""
    return scores.product_average_score(read_reviews(spark, tables), product, exact=True)


def top_products_by_average(spark: SparkSession, tables: str, k: int = TOP_K_PRODUCTS) -> DataFrame:
    """The k products with the best rounded mean score."""
    return scores.top_products_by_average(read_reviews(spark, tables), k)


def film_scores_over_editions(spark: SparkSession, tables: str) -> DataFrame:
    """Mean score per film, its editions merged and each shared review counted once."""
    return editions.film_scores(read_reviews(spark, tables))


def best_product(spark: SparkSession, tables: str) -> DataFrame:
    """The product with the best rounded mean score."""
    return scores.best_product(read_reviews(spark, tables))


def top_products_by_review_count(spark: SparkSession, tables: str,
                                 k: int = TOP_K_PRODUCTS) -> DataFrame:
    """The k products with the most review rows."""
    return scores.top_products_by_review_count(read_reviews(spark, tables), k)


def most_reviewed_product(spark: SparkSession, tables: str) -> DataFrame:
    """The product with the most review rows."""
    return scores.most_reviewed_product(read_reviews(spark, tables))


def best_product_with_min_reviews(spark: SparkSession, tables: str, n: int = MIN_REVIEWS) -> DataFrame:
    """Among products with at least n review rows, the best unrounded mean."""
    return scores.best_product_with_min_reviews(read_reviews(spark, tables), n)


def best_product_min_reviews_sweep(spark: SparkSession, tables: str,
                                   thresholds=MIN_REVIEWS_SWEEP) -> DataFrame:
    """The best-scored product for each review-count threshold, in one pass."""
    return scores.best_product_min_reviews_sweep(read_reviews(spark, tables), thresholds)


def product_count(spark: SparkSession, tables: str) -> DataFrame:
    """Exact number of distinct products."""
    return scores.product_count(read_reviews(spark, tables))


def user_count(spark: SparkSession, tables: str) -> DataFrame:
    """Exact number of distinct reviewers."""
    return scores.user_count(read_reviews(spark, tables))


def product_score_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per product: review rows, distinct reviewers, mean score."""
    return scores.product_score_summary(read_reviews(spark, tables))


def fair_product_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per product: mean score, and the score corrected for its reviewers' habits and for few reviews."""
    return fair_scores.fair_product_scores(read_reviews(spark, tables))


def review_history_features(spark: SparkSession, tables: str) -> DataFrame:
    """Every review with what earlier reviews said of its product and by its reviewer."""
    return history.review_history_features(read_reviews(spark, tables), read_holdout(spark, tables))


def user_activity_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per reviewer: review rows, distinct products, mean score given."""
    return scores.user_activity_summary(read_reviews(spark, tables))


def repeated_review_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews stored more than once, identical in every field, with their copy count."""
    return scores.repeated_review_rows(read_reviews(spark, tables))


def monthly_review_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews, distinct products and mean score per calendar month."""
    return scores.monthly_review_volume(read_reviews(spark, tables))


def helpfulness_votes(spark: SparkSession, tables: str) -> DataFrame:
    """Each review's vote text split into helpful and total counts."""
    return helpfulness.helpfulness_votes(read_reviews(spark, tables))


def user_helpfulness_all(spark: SparkSession, tables: str) -> DataFrame:
    """Summed helpful and total votes and their ratio for every reviewer with votes."""
    return helpfulness.user_helpfulness_all(read_reviews(spark, tables))


def top_helpful_users(spark: SparkSession, tables: str, k: int = TOP_K_HELPFUL) -> DataFrame:
    """The k reviewers with the highest rounded helpfulness ratio."""
    return helpfulness.top_helpful_users(read_reviews(spark, tables), k)


def all_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every word over all review texts."""
    return words.all_word_counts(read_reviews(spark, tables))


def top_words(spark: SparkSession, tables: str, k: int = TOP_K_WORDS) -> DataFrame:
    """The k most frequent words of all review texts."""
    return words.top_words(read_reviews(spark, tables), k)


def top_words_of_top_products(spark: SparkSession, tables: str, y: int = TOP_Y_PRODUCTS,
                              x: int = TOP_X_WORDS) -> DataFrame:
    """The x most frequent words pooled over the y most reviewed products."""
    return words.top_words_of_top_products(read_reviews(spark, tables), y, x)


def top_words_per_top_product(spark: SparkSession, tables: str, y: int = TOP_Y_PRODUCTS,
                              x: int = TOP_X_WORDS) -> DataFrame:
    """For each of the y most reviewed products, its own x most frequent words."""
    return words.top_words_per_top_product(read_reviews(spark, tables), y, x)


def product_keywords(spark: SparkSession, tables: str, k: int = PRODUCT_KEYWORDS) -> DataFrame:
    """For each product, the k words that set its reviews apart from those of other products."""
    return keywords.product_keywords(read_reviews(spark, tables), k)


# Ranking evaluation of the training-mean baseline against the holdout reviews.

def relevant_items(spark: SparkSession, tables: str) -> DataFrame:
    """Ground truth: distinct (user, product) of holdout reviews scored 3 or more."""
    return evaluation.relevant_items(read_holdout(spark, tables))


def evaluation_users(spark: SparkSession, tables: str) -> DataFrame:
    """Training users with at least one relevant holdout pair."""
    relevant = evaluation.relevant_items(read_holdout(spark, tables))
    return evaluation.evaluation_users(read_reviews(spark, tables), relevant)


def rank_predictions_by_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Every unseen product of every evaluation user, ranked by training mean score."""
    train = read_reviews(spark, tables)
    relevant = evaluation.relevant_items(read_holdout(spark, tables))
    users = evaluation.evaluation_users(train, relevant)
    ranking = evaluation.mean_score_ranking(train)
    return evaluation.rank_unseen_by_global(train, users, ranking)


def _mean_hits(spark: SparkSession, tables: str) -> DataFrame:
    train = read_reviews(spark, tables)
    relevant = evaluation.relevant_items(read_holdout(spark, tables))
    return evaluation.hit_positions(train, relevant, evaluation.mean_score_ranking(train))


def average_precision_by_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Average precision per evaluation user of the training-mean ranking."""
    return evaluation.average_precision(_mean_hits(spark, tables))


def map_by_training_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Mean average precision of the training-mean ranking."""
    return evaluation.mean_average_precision(evaluation.average_precision(_mean_hits(spark, tables)))


def map_truncated_by_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Mean average precision with each precision term floored to a whole number."""
    ap = evaluation.average_precision(_mean_hits(spark, tables), truncate=True)
    return evaluation.mean_average_precision(ap)


# The co-review graph of reviewers.

PAGERANK_ROUNDS = 100
TOP_K_REVIEWERS = 100
PAGERANK_TOLERANCE = 1e-7


def co_review_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Directed edges between every two reviewers of a common product."""
    return graph.co_review_edges(read_reviews(spark, tables))


def co_review_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Co-review edges with the out-degree of their source."""
    return graph.co_review_adjacency(read_reviews(spark, tables))


def reviewer_co_review_degree(spark: SparkSession, tables: str) -> DataFrame:
    """Number of distinct co-reviewers of each reviewer."""
    return pagerank.reviewer_degrees(read_reviews(spark, tables))


def co_review_edge_count(spark: SparkSession, tables: str) -> DataFrame:
    """Edges and vertices of the co-review graph."""
    return graph.edge_count(pagerank.reviewer_degrees(read_reviews(spark, tables)))


def approx_co_review_edge_count(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated edge count of the co-review graph, without building the edges."""
    return graph.approx_edge_count(read_reviews(spark, tables))


def pagerank_ranks(spark: SparkSession, tables: str, rounds: int = PAGERANK_ROUNDS) -> DataFrame:
    """PageRank of every reviewer after a fixed number of rounds."""
    return pagerank.reviewer_pagerank(read_reviews(spark, tables), rounds=rounds)


def pagerank_converged(spark: SparkSession, tables: str,
                       tolerance: float = PAGERANK_TOLERANCE) -> DataFrame:
    """PageRank of every reviewer, iterated to the fixed point."""
    return pagerank.reviewer_pagerank(read_reviews(spark, tables), tolerance=tolerance)


def top_reviewers(spark: SparkSession, tables: str, k: int = TOP_K_REVIEWERS,
                  rounds: int = PAGERANK_ROUNDS) -> DataFrame:
    """The k reviewers of highest PageRank, shown to 5 places."""
    ranks = pagerank.reviewer_pagerank(read_reviews(spark, tables), rounds=rounds)
    return pagerank.top_ranked(ranks, k)


def reviewer_pagerank_at_scale(spark: SparkSession, tables: str, rounds: int = PAGERANK_ROUNDS) -> DataFrame:
    """PageRank and degree of every reviewer of the premiere season, which one film dominates."""
    return pagerank.reviewer_ranks(read_table(spark, tables, "premiere_reviews"), rounds)


def similar_products(spark: SparkSession, tables: str, n: int = SIMILAR_PRODUCTS) -> DataFrame:
    """For every product, the n products whose reviewers overlap most with its own."""
    return similar.similar_products(read_reviews(spark, tables), n)


def split_train_test(spark: SparkSession, tables: str, test_share: float = TEST_SHARE) -> DataFrame:
    """Every review with its part, 'train' or 'test'; both parts are written separately."""
    folder = work_dir(spark, "train-test")
    part = F.when(F.rand(seed=11) < test_share, "test").otherwise("train")
    # One write decides each row's part once and gives each part a folder of its own.
    read_reviews(spark, tables).withColumn("part", part).write.partitionBy("part").parquet(folder)
    return spark.read.parquet(folder)


# Ingest of delivered review files.

def ingest_review_files(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the delivered lines into a new store; the parsed rows."""
    store = work_dir(spark, "review-store")
    ingest.load_lines(read_table(spark, tables, "review_lines"), store)
    return ingest.stored_reviews(spark, store)


def quarantine_review_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the delivered lines into a new store; the quarantined lines."""
    store = work_dir(spark, "review-store")
    ingest.load_lines(read_table(spark, tables, "review_lines"), store)
    return ingest.stored_quarantine(spark, store)


def ingest_review_files_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed rows, or an error naming a bad line when any line fails to parse."""
    return review_lines.parsed_reviews_strict(read_table(spark, tables, "review_lines"))


def load_review_files_once(spark: SparkSession, tables: str) -> DataFrame:
    """The updated review table, written after loading the delivered files into a new store.

    The load runs twice to show that a rerun adds nothing.
    """
    store = work_dir(spark, "review-store")
    lines = read_table(spark, tables, "review_lines")
    ingest.load_lines(lines, store)
    ingest.load_lines(lines, store)
    return materialize(ingest.review_table_after_load(read_reviews(spark, tables), store), "reviews")


# Recommendations from the ALS factor model.

TOP_N_RECOMMENDATIONS = 10


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "review_requests")


def _product_positions(reviews: DataFrame) -> DataFrame:
    products = ranking.dense_index(reviews, "product_id", "product-index")
    return products.select(F.col("id").alias("product_id"), (F.col("idx") + 1).alias("position"))


def index_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Dense int ids of users and products for the factor model."""
    return recommend.index_table(*recommend.index_ids(read_reviews(spark, tables)))


def build_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Every review as an indexed rating triple."""
    r = read_reviews(spark, tables)
    return recommend.build_ratings(r, *recommend.index_ids(r))


def train_als(spark: SparkSession, tables: str) -> DataFrame:
    """The fitted factors, one row per user and per product."""
    return recommend.train_als(read_reviews(spark, tables)).factor_rows()


def known_users(spark: SparkSession, tables: str) -> DataFrame:
    """Requested users that exist in the review store."""
    return requests.known_users(read_reviews(spark, tables), _requests(spark, tables))


def candidate_products(spark: SparkSession, tables: str) -> DataFrame:
    """Per requested user, every product some other user reviewed."""
    r = read_reviews(spark, tables)
    users = requests.known_users(r, _requests(spark, tables))
    return recommend.candidate_products(r, users, _product_positions(r))


def unseen_products(spark: SparkSession, tables: str) -> DataFrame:
    """Per requested user, every product they never reviewed."""
    r = read_reviews(spark, tables)
    users = requests.known_users(r, _requests(spark, tables))
    return recommend.unseen_products(r, users, _product_positions(r))


def predict_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Factor-model predictions for every candidate pair of the requested users."""
    r = read_reviews(spark, tables)
    users = requests.known_users(r, _requests(spark, tables))
    return recommend.scored_pairs(recommend.train_als(r), r, users)


def recommend_requested_users(spark: SparkSession, tables: str,
                              n: int = TOP_N_RECOMMENDATIONS) -> DataFrame:
    """Ten recommendations per requested user from a rank-10 ALS model."""
    r = read_reviews(spark, tables)
    users = requests.known_users(r, _requests(spark, tables))
    return recommend.recommend(recommend.train_als(r), r, users, n)


def recommend_excluding_seen(spark: SparkSession, tables: str,
                             n: int = TOP_N_RECOMMENDATIONS) -> DataFrame:
    """Ten recommendations per requested user, never a product they reviewed."""
    r = read_reviews(spark, tables)
    users = requests.known_users(r, _requests(spark, tables))
    return recommend.recommend(recommend.train_als(r), r, users, n, exclude_seen=True)


def recommend_all_users(spark: SparkSession, tables: str, n: int = TOP_N_RECOMMENDATIONS) -> DataFrame:
    """Ten recommendations for every reviewer, excluding products they reviewed."""
    r = read_reviews(spark, tables)
    users = r.select("user_id").distinct()
    return recommend.recommend(recommend.train_als(r), r, users, n, exclude_seen=True)


def recommend_candidates_fast(spark: SparkSession, tables: str, n: int = TOP_N_RECOMMENDATIONS) -> DataFrame:
    """Ten recommendations for every reviewer out of all that others reviewed, searched by bounds and checked."""
    r = read_reviews(spark, tables)
    return factor_search.checked_best_products(recommend.train_als(r), r, r.select("user_id").distinct(), n)


def select_factor_model(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Errors of six factor models on the holdout reviews; the best is saved under ``path`` for later use."""
    return model_choice.choose_factor_model(read_reviews(spark, tables), read_holdout(spark, tables),
                                            path or work_dir(spark, "factor-model"))


def recommend_new_reviewers(spark: SparkSession, tables: str, n: int = TOP_N_RECOMMENDATIONS,
                            path: str | None = None) -> DataFrame:
    """Ten recommendations per reviewer who first appears in the holdout reviews.

    The model is trained on the reviews alone, saved under ``path`` and read back unchanged.
    """
    r, path = read_reviews(spark, tables), path or work_dir(spark, "factor-model")
    recommend.train_als(r).save(path)
    return fold_in.recommend_new_reviewers(recommend.FactorModel.load(spark, path), r, read_holdout(spark, tables), n)


def recommendation_report(spark: SparkSession, tables: str, n: int = TOP_N_RECOMMENDATIONS) -> DataFrame:
    """Each requested user's recommendations as a text block.

    Every request file gets one text file with its users' blocks, named by its second line.
    """
    r, asked = read_reviews(spark, tables), _requests(spark, tables)
    users = requests.known_users(r, asked)
    recs = recommend.recommend(recommend.train_als(r), r, users, n)
    blocks = materialize(reports.recommendation_blocks(recs, users), "recommendations")
    reports.write_recommendation_files(blocks, asked, work_dir(spark, "recommendation-reports"))
    return blocks


def als_map_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Mean average precision of the ALS rankings against the holdout reviews, which is also printed."""
    train = read_reviews(spark, tables)
    found = materialize(factor_search.model_map(recommend.train_als(train), train, read_holdout(spark, tables)), "map")
    for row in reports.map_line(found).collect():
        print(row.line)
    return found


# Command files and text reports.

def parse_command_files(spark: SparkSession, tables: str) -> DataFrame:
    """Command files split into command and arguments, flagged known or not."""
    return commands.parse_command_files(read_table(spark, tables, "command_lines"))


def command_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every command file's queries run over the reviews and written as one report file each; their lines."""
    return command_report_job.write_command_reports(
        read_reviews(spark, tables), read_table(spark, tables, "command_lines"), work_dir(spark, "command-reports"))


def _written(lines: DataFrame, name: str) -> DataFrame:
    """Write a report as one text file in a new folder; what the file holds."""
    folder = work_dir(lines.sparkSession, name)
    reports.write_lines(lines, folder)
    return reports.read_report(lines.sparkSession, folder).select(F.col("line_no").cast("int"), "line")


def query_report_lines(spark: SparkSession, tables: str, k: int = TOP_K_PRODUCTS) -> DataFrame:
    """The top-k review-count result, written as a text report; its lines."""
    top = scores.top_products_by_review_count(read_reviews(spark, tables), k)
    return _written(reports.review_count_lines(top, k), "review-counts")


def reviewer_pagerank_report(spark: SparkSession, tables: str, k: int = TOP_K_REVIEWERS,
                             rounds: int = PAGERANK_ROUNDS) -> DataFrame:
    """The top reviewers by PageRank, written as a text report; its lines."""
    ranks = pagerank.reviewer_pagerank(read_reviews(spark, tables), rounds=rounds)
    return _written(reports.pagerank_lines(pagerank.top_positions(ranks, k)), "pagerank-report")


def pagerank_report_file(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Write the PageRank report as one text file in ``folder`` and return what the file holds."""
    folder = folder or work_dir(spark, "pagerank-report")
    reports.write_lines(reviewer_pagerank_report(spark, tables), folder)
    return reports.read_report(spark, folder)


# Approximate answers with stated error bounds.

def approx_product_count(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of distinct products (HyperLogLog++)."""
    return approx.approx_distinct(read_reviews(spark, tables), "product_id", "product_count_estimate")


def approx_user_count(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of distinct reviewers (HyperLogLog++)."""
    return approx.approx_distinct(read_reviews(spark, tables), "user_id", "user_count_estimate")


def approx_top_words(spark: SparkSession, tables: str) -> DataFrame:
    """Heavy-hitter words of all review texts with estimated counts."""
    return approx.heavy_hitter_words(read_reviews(spark, tables))


def approx_product_review_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-product review counts, within the stated error (exact here)."""
    return approx.product_review_counts(read_reviews(spark, tables))
