from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_df
from tillstar.llm.side_notes import AnnotationStore

NOTES = {0: [-1, 3, 3], 65_535: [2**62], 65_536: [1, 2], 5 << 33: [7]}


def stored(spark, annotations_by_id):
    pairs = [
        (row_id, value)
        for row_id, values in annotations_by_id.items()
        for value in reversed(values)
    ]
    return AnnotationStore.store(make_df(spark, pairs, "id long, value long"))


def test_attaches_sorted_annotations_to_each_row_without_shuffle(spark):
    input_df = spark.range(140_000).union(spark.range(5 << 33, (5 << 33) + 2))
    annotated_df = input_df.withColumn("notes", stored(spark, NOTES).of("id"))
    assert dict(annotated_df.filter(F.size("notes") > 0).collect()) == NOTES
    assert (
        "Exchange" not in annotated_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("notes", [NOTES, {}])
def test_reader_handles_empty_unordered_and_duplicate_ids(spark, notes):
    read_annotations = stored(spark, notes).reader()
    for ids in ([], [65_536, 0, 9, 0, 1 << 40, 65_536]):
        assert read_annotations(pa.array(ids, pa.int64())).to_pylist() == [
            notes.get(row_id, []) for row_id in ids
        ]


def test_reader_raises_on_missing_directory(tmp_path):
    with pytest.raises(FileNotFoundError):
        AnnotationStore(f"file:{tmp_path}/elsewhere").reader()(pa.array([0]))
