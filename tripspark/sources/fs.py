"""File-system checks through the Hadoop API of the session (any URI scheme)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def publish(spark: SparkSession, written: str, destination: str) -> None:
    """Give a completely written file or folder its final name, which must still be free."""
    fs, source = _fs_and_path(spark, written)
    target = _fs_and_path(spark, destination)[1]
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{destination} cannot take the rows written to {written}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest) through the Hadoop API, overwriting it."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        raise FileNotFoundError(path)
    return "\n".join(r.value for r in spark.read.text(path).collect())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove an intermediate table that the calling job has written itself in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below a folder; none if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath)) if fs.exists(hpath) else []


def first_lines(spark: SparkSession, path: str, suffix: str) -> dict[str, str]:
    """The first line of each file with this suffix, by its path: of the file itself or of those in a folder."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        raise FileNotFoundError(path)
    jvm = spark.sparkContext._jvm
    files = [str(f.getPath()) for f in fs.listStatus(hpath) if f.isFile() and f.getPath().getName().endswith(suffix)]

    def read(file: str) -> str:
        stream = jvm.java.io.InputStreamReader(fs.open(jvm.org.apache.hadoop.fs.Path(file)), "UTF-8")
        reader = jvm.java.io.BufferedReader(stream)
        try:
            return reader.readLine() or ""
        finally:
            reader.close()

    with ThreadPoolExecutor(16) as pool:
        return dict(zip(files, pool.map(read, files)))
