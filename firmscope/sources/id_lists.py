"""Readers for ID lists published as CSV files with varying, unknown layouts.

Each file's layout is inferred from its header. Files with the same layout are then read together
as multiline CSV, where a quoted field may span lines. Multiline CSV is not splittable across tasks,
so there is also a reader for very large files known to contain one record per line.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnull,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    nullif,
    nullifzero,
    posexplode,
    regexp_count,
    regexp_extract,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from firmscope.functions.columns import ColumnOrName, to_column, is_true, sum_or_zero
from firmscope.functions.fields import QUOTED_FIELD_PATTERN, split_csv_line, unquoted
from firmscope.functions.identifiers import valid_id
from firmscope.functions.text import normalize_keyword, normalize_string
from firmscope.operators.joins import lookup, create_empty_df, union_all

logger = logging.getLogger(__name__)

Paths = str | Sequence[str] | None

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
MAX_FILES_IN_LOG = 20
MAX_HEADER_LINES = 100
RECORD_SCHEMA = "file_name string, fields array<string>, weight int"


@dataclass(frozen=True)
class ParsedCsvFiles:
    """The ``layouts`` (from ``detect_layouts``) and parsed ``records`` of a set of CSV files.

    Each record has a ``file_name``, its ``fields`` (null if it has more fields than the header)
    and a ``weight``, which is its contribution to record counts.
    """

    layouts: DataFrame
    records: DataFrame

    def entries(self) -> DataFrame:
        """Return distinct entries per file: a valid ``cnpj``, else ``nome``, with ``n_records``."""
        counts = self._outcomes().select(
            "file_name", "cnpj", "nome", col("n").alias("n_records")
        )
        return counts.dropna(how="all", subset=["cnpj", "nome"])

    def load_report(self) -> DataFrame:
        """Report each file's layout, its total, skipped and invalid records, and valid ID count."""
        has_invalid_id = ~col("too_wide") & col("cnpj").isNull()
        metrics = {
            "data_lines": F.sum("n"),
            "skipped_lines": sum_or_zero(when(col("too_wide"), col("n"))),
            "invalid_lines": sum_or_zero(when(has_invalid_id, col("n"))),
            "valid_ids": count("cnpj"),
        }
        per_file = self._outcomes().groupBy("file_name")
        per_file = per_file.agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )
        layouts = self.layouts.select("file_name", "delimiter", "key_position")
        return layouts.join(per_file, "file_name", "left").fillna(0, list(metrics))

    def audit_columns(self, group_by: ColumnOrName = "file_name") -> DataFrame:
        """Count ``valid_ids`` per file and column, flagging the key and any column with more.

        Files with the same ``group_by`` value are treated as parts of one download.
        """
        file_name = to_column(group_by).alias("file_name")
        id_counts = (
            self.records.select(file_name, "weight", posexplode("fields"))
            .groupBy("file_name", "pos", valid_id("col").alias("cnpj"))
            .agg(F.sum("weight").alias("n"))
            .groupBy("file_name", "pos")
            .agg(count(when(col("n") > 0, col("cnpj"))).alias("valid_ids"))
        )
        columns = self.layouts.filter("header != ''")
        columns = columns.select(
            file_name, "key_position", posexplode("columns")
        ).distinct()
        position = col("pos") + 1
        id_count = coalesce("valid_ids", lit(0))
        is_key = is_true(position == col("key_position"))
        key_id_count = F.max(when(is_key, id_count).otherwise(0)).over(
            Window.partitionBy("file_name")
        )
        return columns.join(id_counts, ["file_name", "pos"], "left").select(
            "file_name",
            position.alias("position"),
            col("col").alias("column_name"),
            is_key.alias("is_key"),
            id_count.alias("valid_ids"),
            (id_count > key_id_count).alias("better_than_key"),
        )

    def _outcomes(self) -> DataFrame:
        """Count records as ``n``, grouped by file, extracted entry and the ``too_wide`` flag."""
        positions = ["key_position", "name_position"]
        key, name = (try_element_at("fields", col(position)) for position in positions)
        layouts = self.layouts.select("file_name", *positions)
        return (
            lookup(self.records, "file_name", layouts, on="file_name")
            .withColumns({"too_wide": isnull("fields"), "cnpj": valid_id(key)})
            .withColumn("nome", when(col("cnpj").isNull(), nullif(name, lit(""))))
            .groupBy("file_name", "too_wide", "cnpj", "nome")
            .agg(F.sum("weight").alias("n"))
            .filter("n > 0")
        )


def normalize_paths(paths: Paths) -> list[str]:
    """Convert ``None``, a single path or a sequence of paths to a list."""
    return [paths] if paths and isinstance(paths, str) else list(paths or ())


def read_id_list(
    spark: SparkSession, paths: Paths, key_hint: str = "cnpj"
) -> DataFrame:
    """Read distinct valid IDs from CSV files or directories; empty if no path is given."""
    return read_csv_files(spark, paths, key_hint).entries().select("cnpj").distinct()


def read_csv_files(
    spark: SparkSession,
    paths: Paths,
    key_hint: str = "cnpj",
    name_hint: str | None = None,
    one_record_per_line: bool = False,
) -> ParsedCsvFiles:
    """Read UTF-8 CSV files or directories and log each file's detected key column.

    The header is the first non-blank record. With ``one_record_per_line`` it is the first line,
    large files are split across tasks, and lines with unbalanced quotes trigger a warning.
    """
    lines = create_empty_df(spark, "file_name string, offset long, line_text string")
    if paths:
        raw_lines = spark.read.text(normalize_paths(paths), recursiveFileLookup=True)
        lines = raw_lines.select(
            "_metadata.file_path", "_metadata.file_block_start", "value"
        )
        lines = lines.toDF("file_name", "offset", "line_text")
    numbered = lines.withColumn("serial", monotonically_increasing_id())
    headers = (
        _read_header_lines(numbered)
        if one_record_per_line
        else _read_header_records(numbered)
    )
    # Safe to collect: one row per file, the same count as Spark's own file listing.
    arrow_layouts = (
        detect_layouts(headers, key_hint, name_hint).toArrow().sort_by("file_name")
    )
    layout_rows = arrow_layouts.to_pylist()
    layouts = spark.createDataFrame(arrow_layouts)
    _log_layouts(layout_rows, key_hint)
    if one_record_per_line:
        return parse_lines(lines, layouts)
    return ParsedCsvFiles(layouts, _read_records(spark, layout_rows))


def detect_layouts(
    headers: DataFrame, key_hint: str = "cnpj", name_hint: str | None = None
) -> DataFrame:
    """Detect ``header``, ``delimiter``, ``columns``, ``key_position`` and ``name_position`` per file.

    The delimiter is ';' if the header contains one, otherwise ','. Each position is the 1-based
    index of the first column whose name contains the hint, ignoring case and accents, or null if
    none matches.
    """

    def find_position(hint: str | None) -> Column:
        if hint is None:
            return lit(None).cast("int")
        matches = transform(
            "columns",
            lambda name: normalize_keyword(name).contains(normalize_string(hint)),
        )
        return nullifzero(array_position(matches, True)).cast("int")

    columns = transform(_parse_fields(ltrim("header", lit(BYTE_ORDER_MARK))), unquoted)
    return (
        headers.withColumnRenamed("line_text", "header")
        .withColumn("delimiter", when(col("header").contains(";"), ";").otherwise(","))
        .withColumn("columns", columns)
        .withColumns(
            {
                "key_position": find_position(key_hint),
                "name_position": find_position(name_hint),
            }
        )
        .withColumn("key_column", try_element_at("columns", col("key_position")))
    )


def parse_lines(lines: DataFrame, layouts: DataFrame) -> ParsedCsvFiles:
    """Parse one record per row of ``lines`` (``file_name``, ``line_text``), headers included."""
    # Text files have no line numbers, so the header is counted like any other line and then
    # cancelled out by a copy with weight -1.
    formats = layouts.select(
        "file_name", "header", "delimiter", size("columns").alias("width")
    )
    joined_lines = lookup(
        lines.select("file_name", "line_text"), "file_name", formats, on="file_name"
    )
    header_retractions = formats.withColumns(
        {"line_text": col("header"), "weight": lit(-1)}
    )
    fields = when(size("quoted") <= col("width"), transform("quoted", unquoted))
    records = (
        joined_lines.withColumn("weight", lit(1))
        .unionByName(header_retractions)
        .filter("line_text != ''")
        # Filters are not pushed down through a generator, so each line is parsed only once.
        .withColumn("quoted", explode(array(_parse_fields("line_text"))))
        .select("file_name", fields.alias("fields"), "weight")
    )
    return ParsedCsvFiles(layouts, records)


def log_per_file(level: int, messages: Sequence[str]) -> None:
    """Log up to ``MAX_FILES_IN_LOG`` per-file messages, then the number omitted."""
    for message in messages[:MAX_FILES_IN_LOG]:
        logger.log(level, "%s", message)
    if len(messages) > MAX_FILES_IN_LOG:
        logger.log(
            level, "and likewise for %d more files", len(messages) - MAX_FILES_IN_LOG
        )


def _read_header_lines(lines: DataFrame) -> DataFrame:
    """Return each file's header line and its count of lines with unbalanced quotes.

    Splits are read sequentially, so the header is the first line of the split at offset 0.
    """
    unbalanced = count_if(regexp_count("line_text", lit('"')) % 2 == 1).alias(
        "unbalanced"
    )
    first_line = min_by("line_text", struct("offset", "serial")).alias("line_text")
    return lines.groupBy("file_name").agg(first_line, unbalanced)


def _read_header_records(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank record, allowing quoted column names to span lines."""
    non_blank = lines.filter("offset = 0").filter(
        col("line_text").rlike(rf"[^\s{BYTE_ORDER_MARK}]")
    )
    line_number = row_number().over(Window.partitionBy("file_name").orderBy("serial"))
    first_lines = non_blank.withColumn("place", line_number).filter(
        col("place") <= MAX_HEADER_LINES
    )
    sorted_lines = sort_array(collect_list(struct("place", "line_text")))["line_text"]
    record_pattern = rf"\A(?:(?<![^;,{BYTE_ORDER_MARK}]){QUOTED_FIELD_PATTERN}|[^\n])*+"
    header = regexp_extract(array_join(sorted_lines, "\n"), record_pattern, 0)
    return first_lines.groupBy("file_name").agg(header.alias("line_text"))


def _read_records(spark: SparkSession, layouts: Iterable[dict]) -> DataFrame:
    paths_by_layout = defaultdict(list)
    for layout in layouts:
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(layout["file_name"]))
        paths_by_layout[layout["delimiter"], len(layout["columns"])].append(
            escaped_path
        )
    record_dfs = [create_empty_df(spark, RECORD_SCHEMA)]
    for (delimiter, num_columns), paths in paths_by_layout.items():
        field_names = [f"field_{position}" for position in range(num_columns)]
        df = spark.read.csv(
            paths,
            schema=", ".join(f"{name} string" for name in [*field_names, "ragged"]),
            sep=delimiter,
            header=True,
            multiLine=True,
            escape='"',
            columnNameOfCorruptRecord="ragged",
        )
        # Spark puts the raw text of records with too few or too many fields in the corrupt record
        # column. Records with too few fields are still accepted.
        corrupt_fields = split_csv_line(ltrim("ragged", lit("\r\n")), delimiter)
        is_valid = isnull("ragged") | (size(corrupt_fields) <= num_columns)
        record_dfs.append(
            df.select(
                "_metadata.file_path", when(is_valid, array(*field_names)), lit(1)
            )
        )
    return union_all(df.toDF(*record_dfs[0].columns) for df in record_dfs)


def _parse_fields(line: ColumnOrName) -> Column:
    return when(col("delimiter") == ";", split_csv_line(line, ";")).otherwise(
        split_csv_line(line, ",")
    )


def _log_layouts(layouts: Sequence[dict], key_hint: str) -> None:
    key_found_msg = "{file_name}: taking IDs from column {key_column!r}"
    key_missing_msg = (
        "{file_name} has no column named like {hint!r} among {columns} and gives no IDs"
    )
    unbalanced_msg = "{file_name} has {unbalanced} lines with unbalanced quotes; do its records span lines?"
    for level, template, matching_layouts in (
        (
            logging.INFO,
            key_found_msg,
            (layout for layout in layouts if layout["key_position"]),
        ),
        (
            logging.WARNING,
            key_missing_msg,
            (layout for layout in layouts if not layout["key_position"]),
        ),
        (
            logging.WARNING,
            unbalanced_msg,
            (layout for layout in layouts if layout.get("unbalanced")),
        ),
    ):
        log_per_file(
            level,
            [template.format(**layout, hint=key_hint) for layout in matching_layouts],
        )
