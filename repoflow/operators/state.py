"""Repository state: one row per repository, under three merge rules, plus its history.

The job keeps, for every repository ever seen, one observation.  Within a batch only the first
row of the repository (smallest ``seq``) is looked at; across batches the smallest tuple
``(pushed_at, language, stars, description)`` wins.  A newer push therefore never refreshes the
row, while an older push - or the same push with fewer stars - replaces it.  Two other rules are
offered: ``earliest`` (smallest tuple over every row, independent of batching) and
``first_seen`` (the first row that arrived).

All rules are aggregations with partial (map-side) aggregation, so a repository that
holds a large share of all rows is folded inside each map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repoflow.functions.text import clean_text
from repoflow.operators.observations import batch_heads, valid_observations

STATE_COLUMNS = ("full_name", "language", "pushed_at", "stars", "description")
ORDER_FIELDS = ("pushed_at", "language", "stars", "description")


def order_fields(rows: DataFrame) -> list[str]:
    """The comparison fields present in ``rows``: description is left out of state that is only
    used for languages and stars."""
    return [f for f in ORDER_FIELDS if f in rows.columns]


def fold_batch_heads(heads: DataFrame) -> DataFrame:
    """Fold per-batch heads into one row per repository: the smallest head tuple wins; among
    equal tuples the smallest batch.  Columns: full_name, language, pushed_at, stars,
    [description,] batch_id."""
    fields = order_fields(heads)
    folded = heads.groupBy("full_name").agg(F.min(F.struct(*fields, "batch_id")).alias("s"))
    return folded.select("full_name", "s.language", "s.pushed_at", "s.stars",
                         *[f"s.{f}" for f in fields if f == "description"], "s.batch_id")


def repo_state(observations: DataFrame, with_description: bool = True) -> DataFrame:
    """State under the default rule (batch heads, smallest tuple).  Without the description
    the kept language, push time and stars are the same; only ``batch_id`` may name an earlier
    batch when two heads differ in their text alone."""
    return fold_batch_heads(batch_heads(observations, with_description))


def earliest_state(observations: DataFrame) -> DataFrame:
    """State as the smallest tuple over all valid rows; ``seq`` is the smallest among rows equal
    to the kept tuple.  Independent of row order and batching."""
    valid = valid_observations(observations)
    folded = valid.groupBy("full_name").agg(F.min(F.struct(
        "pushed_at", "language", "stars", clean_text("description").alias("description"),
        "seq")).alias("s"))
    return folded.select("full_name", "s.language", "s.pushed_at", "s.stars", "s.description",
                         "s.seq")


def first_seen_state(observations: DataFrame) -> DataFrame:
    """State as the first valid row that arrived (smallest ``seq``)."""
    valid = valid_observations(observations)
    folded = valid.groupBy("full_name").agg(F.min_by(
        F.struct("language", "pushed_at", "stars", "description", "seq"), "seq").alias("s"))
    return folded.select("full_name", "s.language", "s.pushed_at", "s.stars",
                         clean_text("s.description").alias("description"), "s.seq")


def state_profiles(observations: DataFrame) -> DataFrame:
    """Per repository, in one pass: the state under all three rules and the latest valid row.

    The first aggregation is per (batch_id, full_name): the batch head (smallest seq), the
    smallest tuple in the batch and the latest row of the batch.  The second folds those per
    repository.  Columns: full_name, ref (default rule), earliest, first_seen and latest, each a
    struct with pushed_at, language, stars and description (ref also batch_id, the others
    seq).
    """
    valid = valid_observations(observations).withColumn(
        "description", clean_text("description"))
    per_batch = valid.groupBy("batch_id", "full_name").agg(
        F.min_by(F.struct("pushed_at", "language", "stars", "description", "seq"),
                 "seq").alias("head"),
        F.min(F.struct("pushed_at", "language", "stars", "description", "seq")).alias("low"),
        F.max_by(F.struct("pushed_at", "language", "stars", "description", "seq"),
                 "seq").alias("last"),
    )
    return per_batch.groupBy("full_name").agg(
        F.min(F.struct("head.pushed_at", "head.language", "head.stars", "head.description",
                       "batch_id")).alias("ref"),
        F.min("low").alias("earliest"),
        F.min_by("head", "head.seq").alias("first_seen"),
        F.max_by("last", "last.seq").alias("latest"),
    )


def merge_checkpoint(checkpoint: DataFrame, heads: DataFrame) -> DataFrame:
    """Upsert this run's batch heads into a saved state under the default rule.

    The saved row competes like a head; on an exact tie it stays (it sorts first through the
    ``from_run`` flag).  Keys that only the checkpoint has are kept unchanged.
    Columns: full_name, language, pushed_at, stars, description, updated_batch.
    """
    saved = checkpoint.select(
        "full_name", "language", "pushed_at", "stars",
        clean_text("description").alias("description"),
        F.lit(0).alias("from_run"), F.col("updated_batch").alias("batch_id"))
    fresh = heads.select("full_name", "language", "pushed_at", "stars", "description",
                         F.lit(1).alias("from_run"), "batch_id")
    folded = saved.unionByName(fresh).groupBy("full_name").agg(
        F.min(F.struct(*ORDER_FIELDS, "from_run", "batch_id")).alias("s"))
    return folded.select("full_name", "s.language", "s.pushed_at", "s.stars", "s.description",
                         F.col("s.batch_id").alias("updated_batch"))


def state_history(heads: DataFrame) -> DataFrame:
    """Fold batch heads in ascending batch order from an empty state and keep every step where a
    repository's row changes.

    The running minimum per repository is a window over that repository's heads, at most one
    per batch, so a hot repository costs one row per batch here, never one per observation.
    Columns: batch_id, full_name, change ('insert' or 'replace'), language, pushed_at, stars,
    old_language, old_pushed_at, old_stars, and description, old_description when the heads
    carry text.  Without text, a head that differs only in its description is no change.
    """
    running = Window.partitionBy("full_name").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    by_batch = Window.partitionBy("full_name").orderBy("batch_id")
    fields = order_fields(heads)
    steps = (heads.select("batch_id", "full_name", F.struct(*fields).alias("head"))
             .withColumn("now", F.min("head").over(running))
             .withColumn("before", F.lag("now").over(by_batch))
             .where(F.col("before").isNull() | (F.col("now") != F.col("before"))))
    text = []
    if "description" in fields:
        text = [F.col("now.description").alias("description"),
                F.col("before.description").alias("old_description")]
    return steps.select(
        "batch_id", "full_name",
        F.when(F.col("before").isNull(), F.lit("insert")).otherwise(F.lit("replace"))
        .alias("change"),
        F.col("now.language").alias("language"), F.col("now.pushed_at").alias("pushed_at"),
        F.col("now.stars").alias("stars"),
        F.col("before.language").alias("old_language"),
        F.col("before.pushed_at").alias("old_pushed_at"),
        F.col("before.stars").alias("old_stars"),
        *text,
    )


def multi_language_repos(observations: DataFrame, state: DataFrame) -> DataFrame:
    """Repositories returned by two or more feeds, with the language their state row uses.
    Columns: full_name, languages (sorted), n_rows (distinct seq), state_language."""
    valid = valid_observations(observations)
    per_repo = (valid.groupBy("full_name")
                .agg(F.array_sort(F.collect_set("language")).alias("languages"),
                     F.count_distinct("seq").alias("n_rows"))
                .where(F.size("languages") >= 2))
    return per_repo.join(state.select("full_name", F.col("language").alias("state_language")),
                         "full_name", "left")


def state_policy_diff(profiles: DataFrame) -> DataFrame:
    """Repositories whose ``earliest`` or ``first_seen`` row differs from the default row.
    Columns: full_name, policy, ref_language, ref_pushed_at, ref_stars, other_language,
    other_pushed_at, other_stars."""
    others = profiles.select(
        "full_name", "ref",
        F.explode(F.array(
            F.struct(F.lit("earliest").alias("policy"), F.col("earliest").alias("other")),
            F.struct(F.lit("first_seen").alias("policy"), F.col("first_seen").alias("other")),
        )).alias("o"))
    differs = ((F.col("ref.language") != F.col("o.other.language"))
               | (F.col("ref.pushed_at") != F.col("o.other.pushed_at"))
               | (F.col("ref.stars") != F.col("o.other.stars"))
               | (F.col("ref.description") != F.col("o.other.description")))
    return others.where(differs).select(
        "full_name", F.col("o.policy").alias("policy"),
        F.col("ref.language").alias("ref_language"),
        F.col("ref.pushed_at").alias("ref_pushed_at"),
        F.col("ref.stars").alias("ref_stars"),
        F.col("o.other.language").alias("other_language"),
        F.col("o.other.pushed_at").alias("other_pushed_at"),
        F.col("o.other.stars").alias("other_stars"),
    )


def state_staleness(profiles: DataFrame) -> DataFrame:
    """Repositories whose latest valid row differs from the kept state row in push time, stars
    or cleaned text.  Columns: full_name, state_pushed_at, latest_pushed_at, state_stars,
    latest_stars, description_changed."""
    differs = ((F.col("ref.pushed_at") != F.col("latest.pushed_at"))
               | (F.col("ref.stars") != F.col("latest.stars"))
               | (F.col("ref.description") != F.col("latest.description")))
    return profiles.where(differs).select(
        "full_name",
        F.col("ref.pushed_at").alias("state_pushed_at"),
        F.col("latest.pushed_at").alias("latest_pushed_at"),
        F.col("ref.stars").alias("state_stars"),
        F.col("latest.stars").alias("latest_stars"),
        (F.col("ref.description") != F.col("latest.description")).alias("description_changed"),
    )


POLICIES = ("batch_head_min", "earliest", "first_seen")


def state_for_policy(observations: DataFrame, policy: str = "batch_head_min") -> DataFrame:
    """State under a named merge rule: ``batch_head_min`` (default), ``earliest`` or
    ``first_seen``.  Columns: full_name, language, pushed_at, stars, description."""
    if policy == "batch_head_min":
        out = repo_state(observations)
    elif policy == "earliest":
        out = earliest_state(observations)
    elif policy == "first_seen":
        out = first_seen_state(observations)
    else:
        raise ValueError(f"unknown policy {policy!r}; expected one of {POLICIES}")
    return out.select(*STATE_COLUMNS)


def register_state_view(state_rows: DataFrame, name: str = "results") -> DataFrame:
    """Expose state to SQL as a temporary view with columns full_name, language,
    stargazers_count and pushed_at, the shape the dashboard queries were written against."""
    view = state_rows.select("full_name", "language", F.col("stars").alias("stargazers_count"),
                             "pushed_at")
    view.createOrReplaceTempView(name)
    return view
