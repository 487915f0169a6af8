"""Repository state in Spark's state store: one entry for each group of repositories, dealt by the hash of their names.

Observations come in micro-batches of one or more whole batches (``batch_id``), in ascending order. For each
repository and batch in which something happened one *step* is produced: whether the kept row changed, what it was
before, and under which language the repository counts as active in the batch. Everything else that the jobs publish
follows from these steps. A batch that lands again finds its number already passed and produces nothing.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from repoflow.config import BATCH_SECONDS, RECENT_SECONDS
from repoflow.functions.text import clean_text
from repoflow.functions.times import epoch_seconds
from repoflow.operators.observations import is_valid

#: Groups of repositories. A call for a key of the state store costs about a millisecond, whatever it holds, so a
#: group holds some thousand repositories of a large run. A checkpoint belongs to the number it was begun with.
GROUPS = 4096

#: A group's repositories as a JSON object: pushed, language, stars, description and last batch by name.
KEPT = StructType([StructField("repositories", StringType())])

STEP = StructType([StructField("full_name", StringType()), StructField("batch_id", LongType()),
                   StructField("changed", BooleanType()), StructField("language", StringType()),
                   StructField("pushed", LongType()), StructField("stars", LongType()),
                   StructField("description", StringType()), StructField("old_language", StringType()),
                   StructField("old_stars", LongType()), StructField("old_description", StringType()),
                   StructField("active_language", StringType())])
#: Columns of an observation as state takes it.
ROW = ["full_name", "batch_id", "seq", "valid", "recent", "language", "pushed", "stars", "description"]

#: Bytes of rows that a task holds before it hands them on by group.
HELD_BYTES = 16 << 20


def decisive(rows: pa.Table) -> np.ndarray:
    """The places of rows that can matter, so that a repository with very many rows sends few of them on.

    Of each repository and batch the first valid row and the earliest recent push decide; one more row of the
    repository stands for a batch without valid rows.
    """
    order = pc.sort_indices(rows, [("seq", "ascending")])
    frame = rows.select(["batch_id", "valid", "recent", "pushed"]).take(order).to_pandas()
    names = rows["full_name"].combine_chunks().dictionary_encode().indices.to_numpy()[order.to_numpy()]
    frame["step"] = names * (frame["batch_id"].max() + 1) + frame["batch_id"]
    valid = frame[frame["valid"]]
    recent = valid[valid["recent"]].sort_values("pushed", kind="stable")
    earliest = recent[recent["pushed"] == recent.groupby("step")["pushed"].transform("min")]
    keep = (frame.drop_duplicates("step").index.union(valid.drop_duplicates("step").index)
            .union(earliest.drop_duplicates("step", keep="last").index))
    return order.to_numpy()[keep]


def by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decisive rows as one row for each group, with a list for each column.

    A row costs the keyed operator far more than a place in a list.
    """
    def lists(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        places = decisive(rows)
        groups = rows["group"].to_numpy()[places]
        order = np.argsort(groups, kind="stable")
        found, first = np.unique(groups[order], return_index=True)
        ends = pa.array(np.append(first, len(order)), pa.int32())
        rows = rows.select(ROW).take(places[order]).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [pa.array(found), *[pa.ListArray.from_arrays(ends, c.combine_chunks()) for c in rows.columns]], ["group", *ROW])

    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.nbytes
        if size > HELD_BYTES:
            yield lists(held)
            held, size = [], 0
    if held:
        yield lists(held)


class KeptRepositories(StatefulProcessor):
    """Within a batch the first row counts; across batches the smallest row is kept.

    Steps without a change or activity are left out, but for one that makes their batch known.
    """

    def init(self, handle) -> None:
        self.kept = handle.getValueState("kept", KEPT)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        found = defaultdict(dict)  # by name and batch: the first valid row and the earliest recent push
        lists = chain.from_iterable(frame[ROW].itertuples(index=False, name=None) for frame in rows)
        for name, batch, seq, valid, recent, language, pushed, stars, description in chain.from_iterable(
                zip(*(column.tolist() for column in columns)) for columns in lists):
            head, active = found[name].get(batch, (None, None))
            if valid and (head is None or seq < head[0]):
                head = seq, (pushed, language, stars, description)
            if valid and recent and (active is None or (-pushed, seq) > active[0]):
                active = (-pushed, seq), language
            found[name][batch] = head, active
        stored = self.kept.get()
        kept = json.loads(stored[0]) if stored else {}
        steps, quiet, known = [], {}, set()
        for name, batches in found.items():
            *now, last = kept.get(name, (None,) * 5)
            now = tuple(now)
            for batch in sorted(b for b in batches if last is None or b > last):
                head, active = batches[batch]
                before, changed = now, head is not None and (now[0] is None or head[1] < now)
                if changed:
                    now = head[1]
                if changed or active:
                    known.add(batch)
                    pushed, language, stars, description = now if changed else (None,) * 4
                    _, old_language, old_stars, old_description = before if changed else (None,) * 4
                    steps.append((name, batch, changed, language, pushed, stars, description,
                                  old_language, old_stars, old_description, active[1] if active else None))
                else:
                    quiet[batch] = name
                last = batch
            kept[name] = (*now, last)
        steps += [(quiet[batch], batch, False, *(None,) * 8) for batch in quiet.keys() - known]
        self.kept.update((json.dumps(kept, ensure_ascii=False),))
        if steps:
            yield pd.DataFrame(steps, columns=STEP.names, dtype=object)

    def close(self) -> None:
        pass


def repository_steps(rows: DataFrame, start: str | datetime, clean: bool = True, batch_seconds: int = BATCH_SECONDS,
                     recent_seconds: int = RECENT_SECONDS) -> DataFrame:
    """Steps of all repositories from a stream of observations (any sortable ``seq``).

    Rows without a name, language, push time or star count never enter state, but their batch is known.
    ``clean`` deletes all but letters and spaces from descriptions; text from the wire has been cleaned before.
    """
    cutoff = F.lit(epoch_seconds(start)) + (F.col("batch_id") + 1) * batch_seconds - recent_seconds
    pushed = F.coalesce(F.unix_micros("pushed_at"), F.lit(0))
    typed = rows.select(
        F.coalesce("full_name", F.lit("")).alias("full_name"), "batch_id", "seq",
        (is_valid() & (F.col("full_name") != "")).alias("valid"), (pushed >= cutoff * 1_000_000).alias("recent"),
        F.coalesce("language", F.lit("")).alias("language"), pushed.alias("pushed"),
        F.coalesce("stars", F.lit(0)).alias("stars"),
        (clean_text("description") if clean else F.coalesce("description", F.lit(""))).alias("description"))
    dealt = typed.withColumn("group", F.pmod(F.xxhash64("full_name"), F.lit(GROUPS)).cast("int"))
    packed = StructType([StructField("group", IntegerType()),
                         *[StructField(name, ArrayType(typed.schema[name].dataType)) for name in ROW]])
    return (dealt.mapInArrow(by_group, packed).groupBy("group")
            .transformWithStateInPandas(KeptRepositories(), STEP, "Append", "None"))


def state_versions(steps: DataFrame) -> DataFrame:
    """Each new row of a repository's state, with the batch from which it holds."""
    return steps.where("changed").select(
        "full_name", F.col("batch_id").alias("from_batch"), "language",
        F.timestamp_micros("pushed").alias("pushed_at"), "stars", "description")


def state_history(versions: DataFrame) -> DataFrame:
    """Stored versions with ``until_batch``, from which the next one holds; null for the current one.

    The state as of batch b are the versions with from_batch <= b and until_batch null or above b.
    """
    following = F.lead("from_batch").over(Window.partitionBy("full_name").orderBy("from_batch"))
    return versions.select("full_name", "from_batch", following.alias("until_batch"), "language", "pushed_at",
                           "stars", "description")


def current_state(versions: DataFrame) -> DataFrame:
    """The newest version of each repository, as the batch job returns it."""
    newest = versions.groupBy("full_name").agg(F.max_by(F.struct(
        "language", "pushed_at", "stars", "description", F.col("from_batch").alias("batch_id")), "from_batch").alias("v"))
    return newest.select("full_name", "v.*")
