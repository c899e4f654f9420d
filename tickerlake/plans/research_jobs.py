"""Retrieval, routing and evaluation jobs over the corpus, questions and answer logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import annual_filings, cell_index, companies, market, research, retrieval
from tickerlake.plans.filing_jobs import corpus
from tickerlake.workspace import read_table, run_folder


def doc_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.doc_chunk(corpus(spark, data_dir))


def chunk_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.chunk_embed(doc_chunk(spark, data_dir))


def stored_chunk_vectors(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Chunks with their vectors, written once to the workspace so that the clustering iterations
    and later probes read stored vectors instead of re-embedding the corpus."""
    chunks = doc_chunk(spark, data_dir)
    vectors = chunks.withColumn("embedding", retrieval.hashed_embedding("text"))
    path = path or run_folder(spark, "chunk_vectors")
    vectors.write.parquet(path)
    return spark.read.parquet(path)


def retrieve_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    return retrieval.retrieve_topk(read_table(spark, data_dir, "questions"), chunk_embed(spark, data_dir), k=5)


def centroid_training(spark: SparkSession, data_dir: str, n_cells: int = 16) -> DataFrame:
    """Cell centroids trained by k-means over every chunk vector of the corpus."""
    vectors = stored_chunk_vectors(spark, data_dir)
    model = retrieval.train_centroids(vectors, n_cells)
    return retrieval.centroid_table(spark, model)


def knowledge_index_build(
    spark: SparkSession, data_dir: str, n_cells: int | None = None, out_path: str | None = None
) -> DataFrame:
    """Whole indexing job: corpus union, chunking, embedding, training of areas and cells, and the
    index written by area with its cells in order."""
    out_path = out_path or run_folder(spark, "knowledge_index")
    vectors = stored_chunk_vectors(spark, data_dir, f"{out_path}/vectors")
    trained = cell_index.train_cells(vectors, n_cells or cell_index.cell_count(vectors.count()))
    trained.write.parquet(f"{out_path}/trained")
    trained = spark.read.parquet(f"{out_path}/trained")
    # An area's vectors meet in one task and so in one file; Spark splits areas that are too large.
    indexed = cell_index.place_in_cells(vectors, trained).hint("rebalance", "area")
    indexed.sortWithinPartitions("area", "cell").write.partitionBy("area").parquet(f"{out_path}/index")
    index = spark.read.schema(indexed.schema).parquet(f"{out_path}/index")
    cell_index.shelve_cells(index).write.parquet(f"{out_path}/cells")
    return index


def vector_index_build(spark: SparkSession, data_dir: str, n_cells: int | None = None) -> DataFrame:
    """Assign every chunk vector to its nearest trained cell and store the index by area and cell."""
    return knowledge_index_build(spark, data_dir, n_cells)


def retrieve_topk_probed(
    spark: SparkSession, data_dir: str, index_path: str | None = None, n_probe: int | None = None, k: int = 5
) -> DataFrame:
    """Approximate top-k per question searching only its ``n_probe`` nearest cells of the index.

    ``index_path`` is a folder written by ``knowledge_index_build``; without one an index is built.
    """
    if index_path is None:
        index_path = run_folder(spark, "knowledge_index")
        knowledge_index_build(spark, data_dir, out_path=index_path)
    index, cells = (spark.read.parquet(f"{index_path}/{part}") for part in ("index", "cells"))
    return cell_index.search_cells(read_table(spark, data_dir, "questions"), index, cells, k, n_probe)


def ticker_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name (ticker, alias, company name, first word) that resolves to a covered ticker."""
    coverage = read_table(spark, data_dir, "coverage")
    names = research.company_names(coverage).select(F.col("name_key").alias("name"))
    return research.ticker_resolve(names, "name", coverage, "ticker")


def scope_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.scope_guard(read_table(spark, data_dir, "questions"), read_table(spark, data_dir, "coverage"))


def question_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.question_route(read_table(spark, data_dir, "questions"))


def answer_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.answer_eval(read_table(spark, data_dir, "answer_log"))


def answer_eval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores and their summary, both stored under a folder of their own for this evaluation run."""
    run = run_folder(spark, "answer_eval")
    research.answer_eval(read_table(spark, data_dir, "answer_log")).write.parquet(f"{run}/scores")
    scores = spark.read.parquet(f"{run}/scores")
    routes = research.question_route(read_table(spark, data_dir, "questions"))
    research.answer_eval_summary(scores, routes).write.parquet(f"{run}/summary")
    return spark.read.parquet(f"{run}/summary")


def feedback_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return research.feedback_rollup(read_table(spark, data_dir, "answer_log"), read_table(spark, data_dir, "questions"))


def company_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cited passages for each company a question names, from that company's own documents."""
    questions = read_table(spark, data_dir, "questions")
    scope = research.scope_guard(questions, read_table(spark, data_dir, "coverage"))
    return companies.company_passages(questions, scope, corpus(spark, data_dir))


def section_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of each named company's latest annual filing, cited by document and section."""
    questions = read_table(spark, data_dir, "questions")
    scope = research.scope_guard(questions, read_table(spark, data_dir, "coverage"))
    return annual_filings.section_citations(questions, scope, read_table(spark, data_dir, "annual_filings"))


def question_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and filing figures that questions ask for, per company, with the filing they come from."""
    questions, coverage = read_table(spark, data_dir, "questions"), read_table(spark, data_dir, "coverage")
    return companies.question_figures(
        questions, research.scope_guard(questions, coverage), coverage,
        read_table(spark, data_dir, "daily_prices"), read_table(spark, data_dir, "filing_docs"),
    )


def position_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per covered company: price, debt, headwinds, revenue outlook and red flags side by side."""
    tables = ["coverage", "daily_prices", "filing_docs", "call_transcripts", "reported_facts", "estimates"]
    return companies.position_brief(*[read_table(spark, data_dir, t) for t in tables])


def _snapshot(spark: SparkSession, data_dir: str, coverage: DataFrame) -> DataFrame:
    prices = read_table(spark, data_dir, "daily_prices")
    covered = coverage.select(F.col("ticker").alias("company_name"))
    return market.latest_snapshot(prices.join(covered, "company_name", "left_semi"))


def _asking_for_documents(questions: DataFrame, routes: DataFrame) -> DataFrame:
    return questions.join(routes.where(F.col("route").isin("qualitative", "both")), "question_id", "left_semi")


def evidence_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and passages per question; passages are the best of the whole corpus."""
    questions, coverage = read_table(spark, data_dir, "questions"), read_table(spark, data_dir, "coverage")
    routes, scope = research.question_route(questions), research.scope_guard(questions, coverage)
    hits = retrieval.retrieve_topk(_asking_for_documents(questions, routes), chunk_embed(spark, data_dir), k=5)
    return research.evidence_combine(routes, scope, _snapshot(spark, data_dir, coverage), hits)


def research_answer_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole question job: scope check, route, figures and passages, and a cited answer per question.

    A question that names companies is answered from their own documents only, one about the whole
    group from those of every covered company. Questions out of scope get a refusal."""
    questions, coverage = read_table(spark, data_dir, "questions"), read_table(spark, data_dir, "coverage")
    routes, scope = research.question_route(questions), research.scope_guard(questions, coverage)
    everyone = F.broadcast(coverage.agg(F.collect_set("ticker").alias("_all")))  # one row, one entry per covered company
    searched = scope.join(everyone).select(
        "question_id", F.when((F.size("companies") == 0) & F.col("names_group"), F.col("_all")).otherwise(F.col("companies")).alias("companies")
    )
    passages = companies.company_passages(_asking_for_documents(questions, routes), searched, corpus(spark, data_dir))
    evidence = research.evidence_combine(
        routes, scope, _snapshot(spark, data_dir, coverage), companies.best_passages(passages)
    )
    return research.cited_answer(evidence, scope)
