"""Jobs over description words, and the documents and reports built from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repoflow.config import REPORT_ORDER, TOP_WORDS
from repoflow.functions.text import clean_text, has_word
from repoflow.functions.times import epoch_seconds
from repoflow.operators import activity, metrics, state, words
from repoflow.operators.observations import distinct_observations
from repoflow.operators.snapshot import ranked_lists, snapshot_documents
from repoflow.plans.common import RUN_START, Inputs
from repoflow.session import new_output_dir
from repoflow.sinks.text import write_text_and_table


def clean_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Every observation's description reduced to ASCII letters and spaces (one row per seq)."""
    obs = Inputs(spark, folder).observations
    return distinct_observations(obs.select("seq", "full_name", "description")).select(
        "seq", "full_name", clean_text("description").alias("description"))


def _state(inputs: Inputs) -> DataFrame:
    return state.fold_batch_heads(inputs.heads)


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Word occurrences per state language over the repositories in state."""
    return words.word_frequencies(_state(Inputs(spark, folder)))


def _configured_state(inputs: Inputs) -> DataFrame:
    return _state(inputs).where(F.col("language").isin(inputs.config.names))


def top_words_by_language(spark: SparkSession, folder: str, k: int = TOP_WORDS) -> DataFrame:
    """The k most frequent words per configured language over repositories in state."""
    inputs = Inputs(spark, folder)
    return words.rank_words(words.word_frequencies(_configured_state(inputs)), ["language"], k)


def top_words_overall(spark: SparkSession, folder: str, k: int = TOP_WORDS) -> DataFrame:
    """The k most frequent words over the state rows of all configured languages."""
    inputs = Inputs(spark, folder)
    freq = words.word_frequencies(_configured_state(inputs), [])
    top = freq.orderBy(F.desc("frequency"), F.asc("word")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("frequency"), F.asc("word")))
        .cast("int").alias("rank"), "word", "frequency")


def top_words_by_batch(spark: SparkSession, folder: str, k: int = TOP_WORDS) -> DataFrame:
    """The top k words per configured language as published after every batch, computed from
    signed word deltas of the state changes rather than by re-ranking the state per batch."""
    inputs = Inputs(spark, folder)
    deltas = words.word_deltas(state.state_history(inputs.heads), inputs.config.names)
    last = inputs.observations.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    return words.ranked_words_by_batch(deltas, last, k)


def distinctive_words(spark: SparkSession, folder: str, k: int = TOP_WORDS) -> DataFrame:
    """The k words per configured language that most set its repositories apart from the others', since the
    most frequent words are mostly the same everywhere."""
    return words.distinctive_words(_configured_state(Inputs(spark, folder)), k)


def active_words_by_batch(spark: SparkSession, folder: str, start: str | datetime = RUN_START,
                          k: int = TOP_WORDS) -> DataFrame:
    """Per batch, the top k words per configured language among that batch's active rows."""
    inputs = Inputs(spark, folder)
    recent = activity.recent_rows(inputs.observations, start)
    kept = activity.dedup_recent(recent, with_description=True)
    kept = kept.where(F.col("language").isin(inputs.config.names))
    freq = words.word_frequencies(kept, ["batch_id", "language"])
    return words.rank_words(freq, ["batch_id", "language"], k).select(
        "batch_id", "language", "rank", "word", "frequency")


def readiness_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The first batch after which every configured language has a state row with a word."""
    inputs = Inputs(spark, folder)
    history = state.state_history(inputs.heads)
    gained = history.select("batch_id", "language",
                            F.when(has_word("description"), 1).otherwise(0).alias("d"))
    lost = (history.where(F.col("change") == "replace")
            .select("batch_id", F.col("old_language").alias("language"),
                    F.when(has_word("old_description"), -1).otherwise(0).alias("d")))
    per_batch = (gained.unionByName(lost).groupBy("batch_id", "language")
                 .agg(F.sum("d").alias("d")))
    grid = metrics.batch_range(spark, inputs.observations, inputs.config)
    running = Window.partitionBy("language").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_words = (grid.join(per_batch, ["batch_id", "language"], "left")
                  .withColumn("n", F.sum(F.coalesce("d", F.lit(0))).over(running)))
    ready = (with_words.groupBy("batch_id").agg(F.min("n").alias("least"))
             .where(F.col("least") > 0))
    return ready.agg(F.min("batch_id").cast("bigint").alias("first_ready_batch"))


def _summary_and_words(inputs: Inputs, k: int) -> tuple[DataFrame, DataFrame]:
    st = _state(inputs)
    summary = metrics.language_summary(st, inputs.config)
    configured = st.where(F.col("language").isin(inputs.config.names))
    ranked = words.rank_words(words.word_frequencies(configured), ["language"], k)
    return summary, ranked


def snapshot_payload(spark: SparkSession, folder: str, k: int = TOP_WORDS) -> DataFrame:
    """The snapshot document: counts, mean stars and top words per configured language."""
    summary, ranked = _summary_and_words(Inputs(spark, folder), k)
    return snapshot_documents(summary, ranked).select("document")


def result_labels(spark: SparkSession, folder: str, k: int = TOP_WORDS) -> DataFrame:
    """The dashboard's text labels: 'Python: 893' per language and 'for, 208' per top word."""
    inputs = Inputs(spark, folder)
    summary, ranked = _summary_and_words(inputs, k)
    names = inputs.config.as_frame(spark).select("language", "display_name")
    repos = summary.join(names, "language").select(
        "language", F.lit("repos").alias("kind"), F.lit(0).alias("rank"),
        F.format_string("%s: %d", "display_name", "repo_count").alias("label"))
    top = ranked.select("language", F.lit("word").alias("kind"), "rank",
                        F.format_string("%s, %d", "word", "frequency").alias("label"))
    return repos.unionByName(top)


def run_report_lines(inputs: Inputs, start, k: int) -> DataFrame:
    summary, ranked = _summary_and_words(inputs, k)
    cfg = inputs.config
    order = {name: i for i, name in enumerate(REPORT_ORDER)}
    ordered = sorted(cfg.names, key=lambda n: (order.get(n, len(order)), n))
    position = F.create_map(*[x for i, n in enumerate(ordered) for x in (F.lit(n), F.lit(i))])
    names = cfg.as_frame(inputs.spark).select("language", "display_name")
    begin = epoch_seconds(start)
    last = inputs.observations.agg(F.max("batch_id")).scalar()
    header = inputs.spark.range(1).select(
        F.lit(0).alias("line_no"),
        F.format_string("%d:%d", F.lit(begin), F.lit(begin) + (last + 1) * 60).alias("line"))
    # Mean stars rounded half up to one decimal; empty when the language has no repositories.
    avg = F.when(F.col("avg_stars").isNotNull(),
                 F.format_number(F.round(F.col("avg_stars").cast("decimal(38,10)"), 1), 1))
    counts = summary.join(names, "language").select(
        (F.lit(1) + position[F.col("language")]).alias("line_no"),
        F.concat_ws(":", "display_name", F.col("repo_count").cast("string"),
                    F.coalesce(F.regexp_replace(avg, ",", ""), F.lit(""))).alias("line"))
    lists = ranked_lists(ranked, ["language"])
    word_lines = (names.join(lists, "language", "left").select(
        (F.lit(1 + len(ordered)) + position[F.col("language")]).alias("line_no"),
        F.concat(F.col("display_name"), F.lit(":"), F.coalesce(F.array_join(
            F.transform(F.arrays_zip("words", "frequencies"),
                        lambda p: F.format_string("(%s,%d)", p["words"], p["frequencies"])),
            ","), F.lit(""))).alias("line")))
    return header.unionByName(counts).unionByName(word_lines).select(
        (F.col("line_no") + 1).cast("int").alias("line_no"), "line")


def run_report(spark: SparkSession, folder: str, start: str | datetime = RUN_START,
               k: int = TOP_WORDS, out: str | None = None) -> DataFrame:
    """The plain-text run report, written as one text file under ``out/text`` (and as a table
    under ``out/table``) and returned as (line_no, line)."""
    lines = run_report_lines(Inputs(spark, folder), start, k)
    return write_text_and_table(lines, out or new_output_dir(spark, "run_report"),
                                order_by=["line_no"], single_file=True)


def approx_top_words(spark: SparkSession, folder: str, k: int = TOP_WORDS,
                     tracked: int = 10_000) -> DataFrame:
    """Estimate of the top k words per configured language, from a sketch of ``tracked`` words.

    Only sketches are shuffled. An estimate errs by a few ``tracked``-ths of all words at most.
    """
    inputs = Inputs(spark, folder)
    occurrences = words.words_of(_configured_state(inputs), ["language"])
    top = occurrences.groupBy("language").agg(
        F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return (top.select("language", F.inline("top").alias("word", "n"))
            .select("language", "word", F.col("n").cast("double").alias("approx_frequency")))
