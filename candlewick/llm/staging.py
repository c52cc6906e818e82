"""Tables written once between the steps of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from candlewick.session import checkpoint_dir


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Cuts the lineage: later steps, repeated reads and tasks rerun after an
    executor is lost start from the written rows.  The files stay as long as
    results may still read them; clear the shared folder when the job is over.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
