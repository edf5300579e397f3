"""Reading a catalog from its folder tree, such as a checked-out repository of contracts."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshlake.sources.tables import CATALOG_FILES


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI (file, hdfs, s3, gs), and the path in it."""
    store, path = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return store, path.rstrip("/")


def read_catalog_tree(spark: SparkSession, folder: str, root: str = "products/") -> DataFrame:
    """The product and contract documents under ``folder`` in the shape of the ``catalog_files`` table.

    Reads ``<root><dir>/<dir>.yaml`` and ``<root><dir>/contracts/*.yaml`` and nothing deeper. The
    product folders are listed first; tasks then list and read their documents. A document that is not
    UTF-8 has a NULL body, which fails validation like any other unreadable one. Files are opened
    directly, because Spark's own readers skip names that start with an underscore.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    store, top = open_folder(folder)
    found = store.get_file_info(fs.FileSelector(f"{top}/{root.rstrip('/')}", allow_not_found=True))
    names = [(f.base_name,) for f in found if f.type == fs.FileType.Directory]
    columns = [f.name for f in CATALOG_FILES.fields]

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = open_folder(folder)
        for name in (n for batch in batches for n in batch["dir_name"]):
            base = f"{top}/{root}{name}"
            files = store.get_file_info(fs.FileSelector(f"{base}/contracts", allow_not_found=True))
            files.append(store.get_file_info(f"{base}/{name}.yaml"))
            rows = []
            for f in files:
                if f.type != fs.FileType.File or not f.base_name.endswith(".yaml"):
                    continue
                with store.open_input_stream(f.path) as stream:
                    data = stream.read()
                try:
                    body = data.decode("utf-8")
                except UnicodeDecodeError:
                    body = None
                rows.append((f.path[len(top) + 1 :], name, f.base_name, body, f.mtime))
            if rows:
                out = pd.DataFrame(rows, columns=columns)
                out["modified_at"] = pd.to_datetime(out["modified_at"], utc=True)
                yield out

    parts = max(1, min(len(names), spark.sparkContext.defaultParallelism * 4))
    folders = spark.createDataFrame(names, "dir_name string").repartition(parts, F.col("dir_name"))
    return folders.mapInPandas(documents, CATALOG_FILES)
