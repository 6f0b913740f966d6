"""Storage for monthly results, appended to by polls and read to render charts."""

import csv
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm import files, schemas
from isotherm.functions.times import to_utc
from isotherm.operators.skew import join_facts
from isotherm.sources.named_files import copy_files, write_text_files
from isotherm.sources.parts import PartFolder
from isotherm.sources.tables import CSV_DIALECT, create_empty_df, write_csv
from isotherm.workspace import materialize

_ROWS_WITH_EXTRAS_SCHEMA = (
    f"{schemas.STORED_ROWS_SCHEMA}, extras array<struct<name: string, cell: string>>"
)


class UnreadableFileError(ValueError):
    """Raised when a file in a store is not a CSV file of monthly results."""


class ResultStore(PartFolder):
    """CSV files with headers, whose first seven columns hold the monthly key and statistics.

    Any flat directory of such files is a valid store, regardless of extension or compression, and
    so is a backup. Additional columns are called *extras* and may vary between files.

    Maintenance jobs *move* rows from CSV files into Parquet, which preserves even malformed values
    exactly, along with the extras and the source file's name and modification time. Reads include
    both CSV and moved rows, and a CSV file supersedes any moved rows with the same file name.

    ``seed`` holds external rows that are treated as moved rows until the first rewrite. ``only`` is
    a file name predicate that filters the CSV files; it does not apply to moved rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        seed: DataFrame | None = None,
        only: Callable[[Column], Column] = lambda name: F.lit(True),
    ):
        super().__init__(spark, location)
        self.seed = seed
        self.only = only

    def read(self) -> DataFrame:
        """Read the seven standard columns as strings, plus ``file_name`` and ``written_at``."""
        return self._with_moved_rows(
            self._csv_rows(self.live_paths(), 0).drop("uri", "extras")
        )

    def read_whole(self, strict: bool = True) -> DataFrame:
        """Like :meth:`read`, but include each row's ``extras`` as name-value pairs.

        If ``strict``, raise an error for any file that doesn't start with the expected header.
        Otherwise, read such files on a best-effort basis.
        """
        paths = self.live_paths()
        if not paths:
            return self._with_moved_rows(
                create_empty_df(self.spark, _ROWS_WITH_EXTRAS_SCHEMA)
            )
        headers_df = (
            self._scan(paths, "text", "value string", strict)
            .filter(F.col("_metadata.file_block_start") == 0)
            .withColumn("place", F.monotonically_increasing_id())
            .groupBy(F.col("_metadata.file_path").alias("uri"))
            .agg(F.min_by("value", "place").alias("header"))
        )
        extras_by_header = {}
        for header, uri in headers_df.groupBy("header").agg(F.min("uri")).collect():
            names = next(csv.reader([header]), [])
            if (
                strict
                and tuple(names[: len(schemas.STORE_COLUMNS)]) != schemas.STORE_COLUMNS
            ):
                raise UnreadableFileError(
                    f"{uri} doesn't start with the header of a store"
                )
            extras_by_header[header] = F.lit(names[len(schemas.STORE_COLUMNS) :]).cast(
                "array<string>"
            )

        # Read one column beyond the widest header to detect rows with too many fields.
        num_cols = max(
            (header.count(",") + 2 for header in extras_by_header), default=0
        )
        rows = self._csv_rows(
            paths if extras_by_header else [],
            num_cols - len(schemas.STORE_COLUMNS),
            strict,
        )
        names = next(iter(extras_by_header.values()), F.array())
        if len(extras_by_header) > 1:
            rows = join_facts(rows, headers_df, ["uri"])
            names = F.coalesce(
                *(
                    F.when(F.col("header") == key, extra_names)
                    for key, extra_names in extras_by_header.items()
                )
            )
        rows = rows.withColumn("extras", _to_named_cells(names, F.col("extras")))
        return self._with_moved_rows(rows.drop("uri", "header"))

    def results(self, schema: str, label: str | None = None) -> DataFrame:
        """Read all rows or one part, casting standard and extra columns to ``schema`` by name."""
        store = (
            self if label is None else ResultStore(self.spark, self.find_part(label))
        )
        return store.read_whole().select(*_cast_to_schema(StructType.fromDDL(schema)))

    def csv_files(self) -> DataFrame:
        """List each CSV file's ``file_name``, ``uri`` and ``path`` relative to the store root."""
        if not self.live_paths():
            return create_empty_df(
                self.spark, "file_name string, uri string, path string"
            )
        uri = F.col("_metadata.file_path").alias("uri")
        relative_path = F.substr(
            "path", F.lit(len(files.qualified_path(self.spark, self.location)) + 2)
        )
        listing_df = self._scan(self.live_paths(), "binaryFile", None)
        return listing_df.select(_decode_file_name(), uri, relative_path.alias("path"))

    def file_names(self) -> DataFrame:
        """Return the distinct file names across CSV files (including empty ones) and moved rows."""
        names = self.csv_files().select("file_name")
        moved_df = self.moved_rows()
        return (
            names if moved_df is None else names.union(moved_df.select("file_name"))
        ).distinct()

    def moved_rows(self, schema: str = _ROWS_WITH_EXTRAS_SCHEMA) -> DataFrame | None:
        """Return the Parquet rows and any active seed rows, or None if neither source exists."""
        rows = None
        if paths := self.live_paths():
            options = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
            rows = self.spark.read.load(paths, "parquet", schema, **options)
            rows = rows if files.count_input_files(rows) else None
        if self.seed is None or self._generations():
            return rows
        rows = create_empty_df(self.spark, schema) if rows is None else rows
        return rows.unionByName(self.seed, allowMissingColumns=True)

    def append(self, results_df: DataFrame, label: str | None = None) -> None:
        """Atomically append results as CSV, skipping the write if the label already exists."""
        if label is None or self.find_part(label) is None:
            with self.new_part(label) as folder:
                write_results(results_df, folder)

    def replace(
        self, results_df: DataFrame, key: Sequence[str], new_file_name: Column
    ) -> None:
        """Idempotently upsert results by ``key``.

        Rows with a new key are inserted into the file given by ``new_file_name``. Only affected
        files are rewritten, each atomically and under its existing name.
        """
        key = list(key)
        extra_cols = results_df.drop(*schemas.STORE_COLUMNS).columns
        extra_cells = _to_named_cells(
            F.lit(extra_cols), F.array(*(F.col(c).cast("string") for c in extra_cols))
        )
        rows = results_df.select(
            F.struct(*key).alias("key"),
            new_file_name.alias("file_name"),
            *_to_string_columns(results_df),
            extra_cells.alias("extras"),
        )
        if not self.live_paths():
            self.write_files(materialize(rows), extra_cols)
            return
        existing_df = self.read_whole().withColumn(
            "key", F.struct(*_cast_to_schema(results_df.select(key).schema))
        )
        rows = materialize(rows)
        matched_df = join_facts(
            existing_df, rows.select("key"), ["key"], "left_semi", stored=True
        )
        matched_df = materialize(
            matched_df.select("key", F.col("file_name").alias("home")).distinct()
        )
        target_files_df = matched_df.groupBy("key").agg(F.min("home").alias("home"))
        rows = rows.join(target_files_df, "key", "left")
        rows = rows.withColumn("file_name", F.coalesce("home", "file_name"))
        affected_files_df = materialize(
            rows.select("file_name").union(matched_df.select("home")).distinct()
        )
        unchanged_df = join_facts(
            existing_df, affected_files_df, ["file_name"], "left_semi", stored=True
        )
        unchanged_df = unchanged_df.join(target_files_df, "key", "left_anti")
        merged_df = materialize(
            rows.unionByName(unchanged_df, allowMissingColumns=True)
        )
        merged_extras = (
            merged_df.select(F.explode("extras.name")).dropna().distinct().collect()
        )
        self.write_files(
            merged_df,
            extra_cols + sorted({name for (name,) in merged_extras} - {*extra_cols}),
            affected_files_df,
        )

    def write_files(
        self,
        rows: DataFrame,
        extra_cols: Sequence[str] = (),
        names: DataFrame | None = None,
    ) -> None:
        """Write string rows to the CSV files given by ``file_name``, overwriting existing files.

        Pass ``names`` to list all output files if some have no rows. Line breaks are escaped.
        """
        names = rows.select("file_name").distinct() if names is None else names
        header_cells = [F.lit(label) for label in (*schemas.STORE_COLUMNS, *extra_cols)]
        cells = [*map(F.col, schemas.STORE_COLUMNS), *map(_get_extra_cell, extra_cols)]
        lines_df = names.select(
            "file_name", F.lit(-1), _to_csv_line(header_cells)
        ).union(rows.select("file_name", F.spark_partition_id(), _to_csv_line(cells)))
        lines_df = lines_df.toDF("file_name", "piece", "text").withColumn(
            "place", F.lit(0)
        )
        write_text_files(self._with_paths(lines_df), self.location)

    def copy_to(self, folder: str, except_names: DataFrame | None = None) -> None:
        """Copy the CSV files byte for byte to ``folder`` and write moved rows there as Parquet."""

        def drop_excluded(rows: DataFrame) -> DataFrame:
            if except_names is None:
                return rows
            return join_facts(rows, except_names, ["file_name"], "left_anti")

        files.make_directory(self.spark, folder)
        if self.live_paths():
            copy_files(
                _get_sources_by_name(drop_excluded(self.csv_files())).toDF(
                    "path", "sources"
                ),
                folder,
            )
        if (moved_df := self._standing_moved_rows()) is not None:
            drop_excluded(moved_df).write.parquet(f"{folder}/{self.new_label()}")

    def copy_in(self, csv_files_df: DataFrame) -> None:
        """Copy files from another store byte for byte, overwriting files with the same name."""
        copy_files(self._with_paths(_get_sources_by_name(csv_files_df)), self.location)

    @contextmanager
    def rewriting(self) -> Iterator["ResultStore"]:
        """Yield an empty staging store that replaces the current contents if the block succeeds."""
        with self.new_generation() as folder:
            yield ResultStore(self.spark, folder)
            files.make_directory(self.spark, folder)

    def move_in(self, rows: DataFrame) -> None:
        """Append rows from another store, unmodified, as a Parquet part."""
        with self.new_part() as folder:
            rows.write.parquet(folder)

    def _with_paths(self, df: DataFrame) -> DataFrame:
        """Add the existing or new ``path`` of each ``file_name``, relative to the store root."""
        root, current_dir = (
            files.qualified_path(self.spark, location)
            for location in (self.location, self._current())
        )
        path = F.concat(
            F.lit(f"{current_dir}/".removeprefix(f"{root}/")),
            sanitize_file_name(F.col("file_name")),
        )
        if self.live_paths():
            existing_paths_df = (
                self.csv_files().groupBy("file_name").agg(F.min("path").alias("path"))
            )
            df = join_facts(df, existing_paths_df, ["file_name"], "left")
            path = F.coalesce("path", path)
        return df.withColumn("path", path)

    def _standing_moved_rows(self) -> DataFrame | None:
        moved_df = self.moved_rows()
        if moved_df is None or not self.live_paths():
            return moved_df
        names = self.csv_files().select("file_name")
        return (
            moved_df
            if names.isEmpty()
            else join_facts(moved_df, names, ["file_name"], "left_anti")
        )

    def _with_moved_rows(self, csv_df: DataFrame) -> DataFrame:
        moved_df = self._standing_moved_rows()
        return (
            csv_df
            if moved_df is None
            else csv_df.union(moved_df.select(csv_df.columns))
        )

    def _csv_rows(
        self, paths: Sequence[str], num_extras: int, strict: bool = True
    ) -> DataFrame:
        """Read CSV rows with their source ``uri`` and an array of ``num_extras`` extra values."""
        if not paths:
            return create_empty_df(
                self.spark,
                f"{schemas.STORED_ROWS_SCHEMA}, extras array<string>, uri string",
            )
        extra_cols = [f"cell_{i}" for i in range(num_extras)]
        schema = ", ".join(
            f"{name} string" for name in (*schemas.STORE_COLUMNS, *extra_cols)
        )
        return self._scan(paths, "csv", schema, strict).select(
            _decode_file_name(),
            *schemas.STORE_COLUMNS,
            to_utc(F.col("_metadata.file_modification_time")).alias("written_at"),
            F.array(*extra_cols).cast("array<string>").alias("extras"),
            F.col("_metadata.file_path").alias("uri"),
        )

    def _scan(
        self,
        paths: Sequence[str],
        file_format: str,
        schema: str | None,
        strict: bool = True,
    ) -> DataFrame:
        """Scan the CSV files, treating any non-hidden, non-Parquet file as CSV so none is missed."""
        options = {
            "recursiveFileLookup": True,
            "header": True,
            "ignoreCorruptFiles": not strict,
        }
        name = F.col("_metadata.file_name")
        # Use a random ``nullValue`` so the reader doesn't parse a quoted "" as null.
        reader = self.spark.read.options(
            **CSV_DIALECT, **options, nullValue=uuid4().hex
        )
        df = reader.load(list(paths), file_format, schema)
        return df.filter(~name.endswith(".parquet") & self.only(name))


def sanitize_file_name(name: Column) -> Column:
    """Return the file name, or a hash-based name if it can't be used for a readable CSV file."""
    is_valid = name.rlike(r"^[^_./:\x00][^/:\x00]*\z") & (F.octet_length(name) <= 200)
    is_valid &= ~name.rlike(r"\.(parquet|_COPYING_|deflate|lz4|snappy|zstd?|gzip)\z")
    return F.when(is_valid, name).otherwise(F.concat(F.sha1(name), F.lit(".csv")))


def write_results(results_df: DataFrame, folder: str) -> None:
    """Write CSV with the seven standard columns first. One line per row keeps files splittable."""
    extra_cols = (
        F.col(name).cast("string")
        for name in results_df.drop(*schemas.STORE_COLUMNS).columns
    )
    write_csv(
        results_df.select(*_to_string_columns(results_df), *extra_cols),
        folder,
        **CSV_DIALECT,
    )


def _get_sources_by_name(csv_files_df: DataFrame) -> DataFrame:
    """Map file names to source URIs, failing on duplicates that would collide in one directory."""
    duplicate_error = F.raise_error(
        F.concat(F.lit("Two files of the store are named "), "file_name")
    )
    sources = F.when(F.count("*") > 1, duplicate_error).otherwise(F.array(F.min("uri")))
    return csv_files_df.groupBy("file_name").agg(sources.alias("sources"))


def _to_string_columns(results_df: DataFrame) -> list[Column]:
    cells = {name: F.col(name).cast("string") for name in schemas.STORE_COLUMNS}
    if dict(results_df.dtypes)["year"] != "string":
        # Readers expect a four-digit year, even when a mistyped timestamp has fewer digits.
        cells["year"] = F.substring("year_month", 1, 4)
    return [_escape_line_breaks(cell).alias(name) for name, cell in cells.items()]


def _escape_line_breaks(cell: Column) -> Column:
    """Replace CR and LF characters with their Unicode control picture symbols."""
    return F.translate(
        cell, "\r\n", "\N{SYMBOL FOR CARRIAGE RETURN}\N{SYMBOL FOR LINE FEED}"
    )


def _to_csv_line(cells: Sequence[Column]) -> Column:
    fields = F.struct(
        *(_escape_line_breaks(cell).alias(f"cell_{i}") for i, cell in enumerate(cells))
    )
    no_trim_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return F.to_csv(fields, CSV_DIALECT | no_trim_options)


def _decode_file_name() -> Column:
    """Decode Spark's URI-encoded file name, in which a plus sign is literal rather than a space."""
    encoded = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded).alias("file_name")


def _to_named_cells(names: Column, cells: Column) -> Column:
    """Zip column names and values into an array of structs, dropping null values."""
    names = names.cast("array<string>")
    cells = cells.cast("array<string>")
    pairs = F.zip_with(
        names,
        cells,
        lambda name, cell: F.struct(name.alias("name"), cell.alias("cell")),
    )
    return F.filter(pairs, lambda pair: pair["cell"].isNotNull())


def _get_extra_cell(name: str) -> Column:
    return F.get(F.filter("extras", lambda extra: extra["name"] == name), 0)["cell"]


def _cast_to_schema(schema: StructType) -> Iterator[Column]:
    for field in schema:
        raw_value = (
            F.col(field.name)
            if field.name in schemas.STORE_COLUMNS
            else _get_extra_cell(field.name)
        )
        yield raw_value.try_cast(field.dataType).alias(field.name)
