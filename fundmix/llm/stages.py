"""Run pipeline stages with checkpoints, so that an interrupted job resumes after its last completed stage."""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fundmix.llm.tables import read_texts
from fundmix.storage.filesystem import Folder
from fundmix.storage.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """Metadata for a completed stage: its input ``source``, Parquet output ``path`` and number of ``rows`` written."""

    name: str
    source: str
    path: str
    rows: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> list[StageResult]:
    """Run the stages in order on the documents in ``data_dir``, writing each result under ``output_dir``.

    Every attempt writes to a new directory, and a ``NAME.json`` manifest records the one that completed. A rerun
    skips completed stages and raises ``ValueError`` if one of them read a different source. File contents are not
    compared, so use a new ``output_dir`` when documents or parameters change.
    """
    folder, results = Folder(spark, output_dir), []
    source = Folder(spark, data_dir).uri
    documents = read_texts(spark, data_dir)
    for name, stage in stages:
        manifest_name = f"{name}.json"
        if manifest_name not in folder.children():
            path = (folder / f"{name}-{uuid.uuid4().hex}").uri
            with scratch_scope():
                stage(spark, documents, data_dir).write.parquet(path)
            new_result = StageResult(
                name, source, path, spark.read.parquet(path).count()
            )
            folder.create_text(manifest_name, json.dumps(new_result._asdict()))
        result = StageResult(**json.loads(folder.read_text(manifest_name)))
        if result.source != source:
            raise ValueError(
                f"The stage {name} in {folder.uri} was run on {result.source}, not on {source}"
            )
        results.append(result)
        source = result.path
        documents = spark.read.parquet(result.path)
    return results
