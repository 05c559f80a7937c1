"""Review of curator annotation deltas as a stream.

Deltas arrive in any order; a delta that arrives late (proposed before deltas already seen)
still only wins its field when it is the newest proposal for it. A stateful step keyed by
entity keeps, in Spark's checkpointed state store, the newest approved delta per field of
that entity (by proposed_on, ties by the higher delta_id) -- a handful of fields per
entity, never the entity's history. Every micro-batch emits the full current field set of
the entities it touched; the batch function reviews them with the batch review operator
and upserts the verdicts: each step writes the touched entities' verdicts (or a tombstone
when all their deltas were cleaned away), and readers keep the newest step per entity.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vellum.operators.validation import approved, reviewed_deltas
from vellum.session import ship_by_value
from vellum.streaming.steps import StepTable
from vellum.streaming.study_lines import use_rocksdb_state

LATEST_SCHEMA = "entity_id bigint, field string, delta_id bigint, value_json string, proposed_us bigint"
STATE_SCHEMA = "fields array<string>, delta_ids array<bigint>, values array<string>, proposed_us array<bigint>"
VERDICT_SCHEMA = "entity_id bigint, status string, n_fields int, n_errors int"
REJECTED_SCHEMA = "entity_id bigint, field string, delta_id bigint, errors array<string>"


def merge_latest(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold new deltas of one entity into its newest-per-field state and emit the whole set."""
    best: dict[str, tuple[int, int, str]] = {}
    if state.exists:
        fields, ids, values, stamps = state.get
        for f, i, v, p in zip(fields, ids, values, stamps):
            best[f] = (int(p), int(i), v)
    for pdf in batches:
        for f, i, v, p in zip(pdf["field"], pdf["delta_id"], pdf["value_json"], pdf["proposed_us"]):
            cand = (int(p), int(i), v)
            cur = best.get(f)
            if cur is None or cand[:2] > cur[:2]:
                best[f] = cand
    fields = sorted(best)
    state.update(
        (fields, [best[f][1] for f in fields], [best[f][2] for f in fields], [best[f][0] for f in fields])
    )
    yield pd.DataFrame(
        {
            "entity_id": [key[0]] * len(fields),
            "field": fields,
            "delta_id": [best[f][1] for f in fields],
            "value_json": [best[f][2] for f in fields],
            "proposed_us": [best[f][0] for f in fields],
        }
    )


ship_by_value(__name__)


class DeltaReviewStream:
    """Streaming review of annotation deltas against the entities' class rules."""

    def __init__(
        self,
        spark: SparkSession,
        entities: DataFrame,
        schema_fields: DataFrame,
        schema_terms: DataFrame,
        state_dir: str,
        require_approved: bool = True,
    ):
        self.spark = spark
        self.entities = entities
        self.schema_fields = schema_fields
        self.schema_terms = schema_terms
        self.require_approved = require_approved
        self.verdicts = StepTable(spark, state_dir, "verdicts", VERDICT_SCHEMA)
        self.rejected = StepTable(spark, state_dir, "rejected", REJECTED_SCHEMA)

    def start(self, deltas_stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        use_rocksdb_state(self.spark)
        d = deltas_stream.where(approved(F.col("review_status"))) if self.require_approved else deltas_stream
        latest = (
            d.select(
                "entity_id",
                "field",
                "delta_id",
                "value_json",
                F.unix_micros("proposed_on").alias("proposed_us"),
            )
            .groupBy("entity_id")
            .applyInPandasWithState(
                merge_latest,
                outputStructType=LATEST_SCHEMA,
                stateStructType=STATE_SCHEMA,
                outputMode="update",
                timeoutConf=GroupStateTimeout.NoTimeout,
            )
        )
        writer = latest.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint).outputMode(
            "update"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        step = int(batch_id)
        deltas = batch.select(
            "entity_id",
            "field",
            "delta_id",
            "value_json",
            F.timestamp_micros("proposed_us").alias("proposed_on"),
            F.lit("approved").alias("review_status"),
        ).persist()
        kept, errors, verdicts = reviewed_deltas(
            deltas, self.entities, self.schema_fields, self.schema_terms, require_approved=False
        )
        touched = deltas.select("entity_id").distinct()
        upsert = touched.join(verdicts, "entity_id", "left").select(
            "entity_id", "status", "n_fields", "n_errors"
        )
        self.verdicts.write(upsert, step)
        rejected = (
            kept.where(F.col("n_errors") > 0)
            .select("entity_id", F.col("key").alias("field"), "delta_id")
            .join(errors.groupBy("entity_id", "field").agg(F.collect_set("rule").alias("errors")), ["entity_id", "field"], "left")
        )
        self.rejected.write(rejected, step)
        deltas.unpersist()

    def current_verdicts(self) -> DataFrame:
        """Newest verdict per entity; entities whose deltas were all cleaned away drop out."""
        return (
            self.verdicts.latest(["entity_id"])
            .where(F.col("status").isNotNull())
            .select("entity_id", "status", "n_fields", "n_errors")
        )
