"""Per-conversation audit of detected faults and applied repairs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.llm.turn_repair import FAULTS

COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")


def audit_repairs(plans: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Aggregate the output of ``plan_repairs`` into one row per ``conv_id``.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count faults;
    and ``illegal`` counts invalid role transitions. ``audit`` concatenates the edit codes, and
    ``repaired_sha256`` is the hash of the repaired turns formatted as ``role:text`` lines.

    A ``conv_id`` in ``expected`` that has no plan, because all its turns are missing, gets zero
    counts, an empty audit and the hash of the empty string.
    """
    edits = F.col("edits")
    retained_turns = F.filter(edits, lambda edit: edit.edit != "D")
    parts = plans.select(
        "conv_id",
        "part",
        "n_parts",
        _array_sum(edits.gap).alias("gaps"),
        *(_count_occurrences(edits.fault, fault).alias(fault) for fault in FAULTS),
        _count_occurrences(edits.illegal, True).alias("illegal"),
        _array_sum(edits.cost).alias("cost"),
        F.array_join(edits.edit, "").alias("audit"),
        F.array_join(F.transform(retained_turns, _format_turn), "\n").alias("repaired"),
    )
    single_part = parts.where(F.col("n_parts") == 1).select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2("repaired", 256).alias("repaired_sha256"),
    )
    audits = single_part.union(
        _merge_parts(parts.where(F.col("n_parts") > 1), single_part)
    )
    if expected is None:
        return audits
    expected_ids = (
        expected.select("conv_id").distinct().select(F.struct("conv_id").alias("chain"))
    )
    return (
        expected_ids.join(
            audits.withColumn("chain", F.struct("conv_id")), "chain", "full"
        )
        .select("chain.conv_id", *audits.columns[1:])
        .fillna(dict.fromkeys(COUNT_COLUMNS, 0))
        .fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    )


def _merge_parts(parts: DataFrame, template_df: DataFrame) -> DataFrame:
    """Merge each conversation's parts in one task, since SHA-256 must be computed sequentially."""
    schema = to_arrow_schema(template_df.schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            counts, edit_codes, digest, sep = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                "",
            )
            for part in conv_parts:
                counts = {name: count + part[name] for name, count in counts.items()}
                edit_codes.append(part["audit"])
                if part["repaired"]:
                    digest.update((sep + part["repaired"]).encode())
                    sep = "\n"
            text_fields = {
                "audit": "".join(edit_codes),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **counts, **text_fields}], schema
            )

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(merge_partition, template_df.schema)


def _format_turn(edit: Column) -> Column:
    return F.concat(edit.role, F.lit(":"), edit.text)


def _count_occurrences(values: Column, target: str | bool) -> Column:
    return F.size(F.filter(values, lambda value: value == target)).cast("long")


def _array_sum(values: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(F.array_compact(values), zero, lambda acc, x: acc + x)
