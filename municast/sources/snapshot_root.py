"""Reading a snapshot root folder directly.

A snapshot root holds ``<YYYYMMDD>/data.csv`` files.  :func:`list_snapshot_root`
lists it as a table of entries (``path, parent, name, is_dir, modified_at``,
paths relative to the root) from a recursive ``binaryFile`` scan that reads
only file metadata; folders are derived from file paths, so empty folders
do not appear.  :func:`read_snapshot_csvs` reads the CSV files of the chosen
folders by header (columns found by name, so reordered columns still line
up) into ``folder, file_name, Cve_Ent, Cve_Mun, Value`` as text.
:func:`scan_snapshot_root` reads all versions at once, however many folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from municast.functions.keys import integer_key, parse_integer
from municast.operators.snapshots import DATA_FILE, SNAPSHOT_COLUMNS, VERSION_PATTERN

# A line of a CSV file and, after a comma, a field; quotes may hold either's end.
CSV_LINE = r'(?:[^"\r\n]++|"[^"]*+")++'
CSV_FIELD = r',((?:[^",]++|"[^"]*+")*+)'


def _relative(path_col, root: str):
    """The part of a file URI below ``root`` (scheme and authority ignored)."""
    prefix = root.rstrip("/").split(":", 1)[-1].lstrip("/") + "/"
    stripped = F.regexp_replace(path_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "")
    return F.substring_index(stripped, prefix, -1)


def list_snapshot_root(spark: SparkSession, root: str) -> DataFrame:
    """Entries under ``root`` shaped like a directory listing."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", F.col("modificationTime").alias("modified_at"))
    )
    rel = files.select(_relative(F.col("path"), root).alias("path"), "modified_at")
    parts = rel.withColumn("parts", F.split("path", "/"))
    file_rows = parts.select(
        "path",
        F.when(F.size("parts") > 1, F.array_join(F.slice("parts", 1, F.size("parts") - 1), "/"))
        .otherwise(F.lit(""))
        .alias("parent"),
        F.element_at("parts", -1).alias("name"),
        F.lit(False).alias("is_dir"),
        "modified_at",
    )
    folders = (
        file_rows.where(F.col("parent") != "")
        .groupBy("parent")
        .agg(F.max("modified_at").alias("modified_at"))
        .select(
            F.col("parent").alias("path"),
            F.lit("").alias("parent"),
            F.col("parent").alias("name"),
            F.lit(True).alias("is_dir"),
            "modified_at",
        )
        .where(~F.col("path").contains("/"))
    )
    return file_rows.unionByName(folders)


def read_snapshot_csvs(spark: SparkSession, root: str, folders: list[str], file_name: str = "data.csv") -> DataFrame:
    """The data lines of ``<root>/<folder>/<file_name>`` for each folder, as text.

    Each file is read with its own header and the results are unioned by
    column name: one multi-file CSV read would bind every file's columns by
    the first file's header positions.
    """
    empty = spark.createDataFrame([], "folder string, file_name string, Cve_Ent string, Cve_Mun string, Value string")
    out = empty
    for folder in folders:
        raw = spark.read.option("header", "true").option("inferSchema", "false").csv(
            f"{root.rstrip('/')}/{folder}/{file_name}"
        )
        absent = [c for c in SNAPSHOT_COLUMNS if c not in raw.columns]
        if absent:
            raise ValueError(f"{folder}/{file_name} lacks {', '.join(absent)}")
        out = out.unionByName(raw.select(F.lit(folder).alias("folder"), F.lit(file_name).alias("file_name"), *SNAPSHOT_COLUMNS))
    return out


def _csv_fields(line: Column) -> Column:
    """The fields of a CSV line, without their quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1))
    bare = lambda f: F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.when(f.startswith('"'), bare(f)).otherwise(f))


def scan_snapshot_root(spark: SparkSession, root: str) -> DataFrame:
    """Every version under ``root`` with its keyed values: ``snapshot_date,
    n_lines, esmun, Value``.

    A version is a folder directly under the root that is named by eight digits
    and holds at least one file; its data is the ``data.csv`` directly inside.
    All files are read in one scan, each by its own header, so columns may come
    in any order and among others; one that lacks an id or the value fails the
    job.  Ids and values are integers after trimming, null if blank; the key is
    null if an id is.  Blank lines don't count.  A file with only a header gives
    one row with ``n_lines`` 0, a version without a file one with all null.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    parts = F.split(_relative(F.col("path"), root), "/")
    versions = files.load(root).select(parts.alias("p")).where((F.size("p") > 1) & F.col("p")[0].rlike(VERSION_PATTERN))
    versions = versions.select(F.col("p")[0].alias("snapshot_date")).distinct()

    data = files.option("pathGlobFilter", DATA_FILE).load(root).withColumn("p", parts).where(F.size("p") == 2)
    text = F.regexp_replace(F.decode("content", "UTF-8"), "^\ufeff", "")
    lines = F.filter(F.regexp_extract_all(text, F.lit(CSV_LINE), F.lit(0)), lambda x: F.trim(x) != "")
    data = data.select(F.col("p")[0].alias("snapshot_date"), lines.alias("lines"))
    header = F.transform(_csv_fields(F.get("lines", F.lit(0))), lambda name: F.trim(name))
    places = []
    for name in SNAPSHOT_COLUMNS:
        place = F.array_position("header", name)
        lacking = F.raise_error(F.concat("snapshot_date", F.lit(f"/{DATA_FILE} lacks {name}")))
        places.append(F.when(F.coalesce(place, F.lit(0)) > 0, place - 1).otherwise(lacking).cast("int").alias(f"at_{name}"))
    data = data.withColumn("header", header).select("snapshot_date", "lines", *places)
    rows = data.select(
        "snapshot_date", *[f"at_{c}" for c in SNAPSHOT_COLUMNS], (F.size("lines") - 1).cast("bigint").alias("n_lines"),
        F.explode_outer(F.slice("lines", F.lit(2), F.greatest(F.size("lines"), F.lit(1)))).alias("line"),
    ).withColumn("fields", _csv_fields(F.col("line")))
    value = lambda name: parse_integer(F.get("fields", F.col(f"at_{name}")))
    rows = rows.select("snapshot_date", "n_lines", integer_key(value("Cve_Ent"), value("Cve_Mun")).alias("esmun"), value("Value").alias("Value"))
    return versions.join(rows, "snapshot_date", "left")
