"""Run corpus pipeline stages with checkpoints, so a restart repeats only the interrupted stage.

Each stage attempt writes to a new directory and commits it with a marker file. The marker records the
stage's input path, so a checkpoint is reused only for the same input.
"""

import argparse
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelclock.paths import Folder, SharedPath, resolve_job_folder
from parcelclock.session import build_session

Stages = Sequence[tuple[str, Callable[[SparkSession, DataFrame, Folder], DataFrame]]]

_MARKER = "_MADE_FROM"


def iter_stage_results(
    spark: SparkSession, stages: Stages, source: Folder, folder: Folder | None = None
) -> Iterator[tuple[str, SharedPath]]:
    """Run or reuse each stage in order, yielding its name and Parquet output path under ``folder``.

    The first stage reads the ``documents`` table in ``source``. Checkpoints are matched by input path
    only, so use a new folder after changing the documents or a stage's settings. Old outputs are
    never deleted.
    """
    job_dir = resolve_job_folder(spark, "corpus", folder)
    input_path = SharedPath(spark, source) / "documents.parquet"
    for name, stage in stages:
        output_path = _finished(job_dir / name, made_from=input_path)
        if output_path is None:
            output_path = job_dir / name / uuid.uuid4().hex
            stage(spark, spark.read.parquet(str(input_path)), source).write.parquet(
                str(output_path)
            )
            (output_path / _MARKER).write_text(str(input_path))
        yield name, output_path
        input_path = output_path


def run_stages(
    spark: SparkSession, stages: Stages, source: Folder, folder: Folder | None = None
) -> DataFrame:
    """Run all stages and return the final stage's output. See ``iter_stage_results``."""
    *_, (_, output_path) = iter_stage_results(spark, stages, source, folder)
    return spark.read.parquet(str(output_path))


def main(stages: Stages, argv: Sequence[str] | None = None) -> None:
    """Run the stages from the command line, printing each stage's name, row count and output path."""
    parser = argparse.ArgumentParser(
        description=f"Run {', '.join(name for name, _ in stages)}."
    )
    parser.add_argument(
        "--source", required=True, help="the folder of tables, with the documents"
    )
    parser.add_argument(
        "--folder", required=True, help="where results go; name it again to resume"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, output_path in iter_stage_results(
        spark, stages, args.source, args.folder
    ):
        print(
            name,
            spark.read.parquet(str(output_path)).count(),
            output_path,
            sep="\t",
            flush=True,
        )


def _finished(stage_dir: SharedPath, made_from: SharedPath) -> SharedPath | None:
    committed_paths = (stage_dir / name for name in stage_dir.folders_with(_MARKER))
    return next(
        (
            path
            for path in committed_paths
            if (path / _MARKER).read_text() == str(made_from)
        ),
        None,
    )
