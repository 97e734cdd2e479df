"""Direct file I/O from tasks, for formats that Spark has no writer for.

Each task attempt writes to unique file names and returns them as rows of an index, which Spark
commits as Parquet. Readers only open indexed files, so they never see files orphaned by a lost executor.
The filesystem must be supported by Arrow: a shared mount, HDFS, S3, GCS or Azure.
"""

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from prizeledger.session import hadoop_path


def resolve_folder_uri(spark: SparkSession, location: str) -> str:
    """Resolve a Spark path to a fully qualified URI, including its scheme."""
    fs, path = hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def generate_file_name() -> str:
    """Generate a file name that is unique across tasks and attempts."""
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    return fs.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = FileSystem.from_uri(folder)
    return fs.open_input_file(f"{path}/{name}")
