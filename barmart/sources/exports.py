"""Plain Parquet exports at fixed paths, for consumers outside the warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barmart.runtime import PARQUET_OPTIONS, run_concurrently
from barmart.sources.files import Folder

# Marker file that identifies a directory as an export and stores its version. Parquet readers ignore it.
_VERSION_MARKER = "_EDITION"


def write_exports(
    spark: SparkSession, location: str, outputs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each output to `location/name`, fully replacing the previous version, and read it back.

    All outputs are written to a temporary directory first, so a failed job leaves the previous version intact.
    They are then renamed into place, and the replaced versions are archived in `_superseded` until a retention
    policy removes them. A directory that is not a previous export is never modified.
    """
    root = Folder(spark, location)
    existing = [name for name in outputs if root.exists(name)]
    if unmanaged := [
        name for name in existing if not root.exists(f"{name}/{_VERSION_MARKER}")
    ]:
        raise FileExistsError(
            f"{root.location} holds {', '.join(unmanaged)}, which no export has written"
        )
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:12]}"
    temp_dir = f"_draft-{version}"
    archive_dir = f"_superseded/{version}"

    def write_output(name: str) -> None:
        outputs[name].write.options(**PARQUET_OPTIONS).parquet(
            root.resolve(f"{temp_dir}/{name}")
        )
        root.create_text(f"{temp_dir}/{name}/{_VERSION_MARKER}", version)

    try:
        run_concurrently(spark, [partial(write_output, name) for name in outputs])
        for name in outputs:
            is_target_free = name not in existing or root.rename(
                name, f"{archive_dir}/{name}"
            )
            if not (is_target_free and root.rename(f"{temp_dir}/{name}", name)):
                raise OSError(f"Could not replace {root.resolve(name)}")
    finally:
        root.remove(temp_dir)
    return {
        name: spark.read.schema(df.schema).parquet(root.resolve(name))
        for name, df in outputs.items()
    }
