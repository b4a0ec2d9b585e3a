"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from collections.abc import Collection

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, for readers unaware of Spark's default file system."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def require_absent(spark: SparkSession, folder: str, names: Collection[str]) -> None:
    """Raise ``FileExistsError`` if ``folder`` contains any of ``names``."""
    if conflicts := [name for name in list_names(spark, folder) if name in names]:
        raise FileExistsError(f"{folder} already has {', '.join(conflicts)}")


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the files of a delivery, which is either a single file or a directory of part files."""
    fs, hadoop_path = locate(spark, path)
    if fs.isFile(hadoop_path):
        return [path]
    return [f"{path}/{name}" for name in list_names(spark, path)]


def read_first_line(spark: SparkSession, path: str) -> bytes:
    """Read the first line, including its line feed. Compression is inferred from the extension."""
    fs, hadoop_path = locate(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        buffer = b""
        while b"\n" not in buffer and (chunk := bytes(stream.readNBytes(2**16))):
            buffer += chunk
        return b"".join(buffer.partition(b"\n")[:2])
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def replace_file(spark: SparkSession, staging_path: str, path: str) -> None:
    """Replace ``path`` with a staged file, atomically where the file system supports it."""
    (fs, source), target = locate(spark, staging_path), locate(spark, path)[1]
    if fs.isDirectory(target):
        raise IsADirectoryError(path)
    # A plain rename fails on file systems that require an explicit overwrite option.
    if not fs.rename(source, target):
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        context_class.getFileContext(fs.getUri(), fs.getConf()).rename(
            source, target, options
        )


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new text file atomically, so readers never see a partial write."""
    fs, hadoop_path = locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    folder, _, name = path.rpartition("/")
    staging_path = f"{folder}/_{name}.draft"
    write_text(spark, staging_path, text)
    if not fs.rename(locate(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not publish {path}")
