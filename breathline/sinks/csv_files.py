"""Station CSV files: one text file per station file name, to which lines are only added.

An append writes the new version of each touched file beside the folder, its old
lines first and byte for byte, and then renames it over the old one.  A reader
therefore sees a file with all of an append's lines or with none, and a run that
stops between two files is finished by the next, which resumes from the files.

One file is one sorted write by one task, since a text file has one end; the sort
spills, so its length isn't bounded by memory, and files are written in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breathline.session import fresh_dir
from breathline.sinks.tables import path_exists
from breathline.sources.files import read_text_lines, source_name
from breathline.sources.tables import EXPORT_LINES

LONGEST_NAME = 200  # bytes; file systems allow 255
# The escape itself comes first; then path separators, wildcards and control characters.
UNSAFE = '%/\\:*?"<>|{}[]#\t\n\r'


def disk_name(file_name: Column) -> Column:
    """A file name that any file system takes: unsafe characters escaped, long names cut and hashed."""
    escaped = file_name
    for character in UNSAFE:
        escaped = F.replace(escaped, F.lit(character), F.lit(f"%{ord(character):02X}"))
    escaped = F.regexp_replace(escaped, "^([._])", "-$1")  # readers skip names that begin so
    # a character has at most 4 bytes, so this many always fit
    cut = F.concat(F.left(escaped, F.lit(LONGEST_NAME // 4)), F.lit("~"), F.sha2(file_name, 256), F.lit(".csv"))
    return F.when(F.octet_length(escaped) > LONGEST_NAME, cut).otherwise(escaped)


class CsvFiles:
    """The CSV files in ``<root>/files``; ``<root>/names`` keeps the full name of each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folder = self.root + "/files"
        self.names_path = self.root + "/names"

    def names(self) -> DataFrame:
        if not path_exists(self.spark, self.names_path):
            return self.spark.createDataFrame([], "disk_name string, file_name string")
        return self.spark.read.schema("disk_name string, file_name string").parquet(
            self.names_path).distinct()

    def lines(self) -> DataFrame:
        """All lines as the files hold them: file_name, line_no, line (without the line feed)."""
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], EXPORT_LINES)
        return (read_text_lines(self.spark, self.folder).withColumnRenamed("file_name", "disk_name")
                .join(self.names(), "disk_name").select("file_name", "line_no", "line"))

    def existing(self) -> DataFrame:
        """Full names of the files that exist; their contents are not read."""
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], "file_name string")
        present = self.spark.read.format("binaryFile").load(self.folder).select(source_name().alias("disk_name"))
        return self.names().join(present, "disk_name").select("file_name")

    def seed(self, lines: DataFrame) -> None:
        """Write the files among `lines` that do not exist yet, each line as it is."""
        self.append(lines.join(self.existing(), "file_name", "left_anti"))

    def append(self, lines: DataFrame) -> None:
        """Add lines (file_name, line_no, line) after those that their files already hold.

        Line numbers must go on from a file's last line; files that do not exist
        are created.  Files without new lines are neither read nor written.
        """
        staged = fresh_dir(self.spark, "csv-lines")
        lines.select("file_name", "line_no", "line", disk_name(F.col("file_name")).alias("disk_name")) \
            .write.parquet(staged)
        new = self.spark.read.parquet(staged)
        keys = {r.disk_name: r.file_key for r in new.select(
            "disk_name", F.sha2("disk_name", 256).alias("file_key")).distinct().collect()}  # one per file
        if not keys:
            return
        # Names first: a file without a name would be invisible, a name without a file is harmless.
        (new.select("disk_name", "file_name").distinct().join(self.names(), "disk_name", "left_anti")
         .coalesce(1).write.mode("append").parquet(self.names_path))
        old = [p for p in (f"{self.folder}/{name}" for name in keys) if path_exists(self.spark, p)]
        everything = new.select("disk_name", "line_no", "line")
        if old:
            everything = everything.unionByName(
                read_text_lines(self.spark, old).withColumnRenamed("file_name", "disk_name"))
        versions = fresh_dir(self.spark, "csv-files")
        keyed = everything.withColumn("file_key", F.sha2("disk_name", 256))
        (keyed.repartition("file_key").sortWithinPartitions("file_key", "line_no")
         .select(F.col("line").alias("value"), "file_key")
         .write.option("lineSep", "\n").partitionBy("file_key").text(versions))
        self._publish({name: f"{versions}/file_key={key}" for name, key in keys.items()})

    def _publish(self, versions: dict[str, str]) -> None:
        """Rename each file's new version over the old one; every rename is a single step."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        folder = hadoop.Path(self.folder)
        system = folder.getFileSystem(conf)
        system.mkdirs(folder)
        context = hadoop.FileContext.getFileContext(system.getUri(), conf)
        modes = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        modes[0] = hadoop.Options.Rename.OVERWRITE
        for name, version in sorted(versions.items()):
            parts = system.listStatus(hadoop.Path(version))
            part = next(p.getPath() for p in parts if p.getPath().getName().startswith("part-"))
            context.rename(part, hadoop.Path(folder, name), modes)
